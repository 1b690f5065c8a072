"""Canonical values of the warehouse's categorical columns. Reports match them exactly."""

REGIONS = (
    "London",
    "South East",
    "South West",
    "Midlands",
    "North West",
    "North East",
    "Scotland",
    "Wales",
)
CUSTOMER_TYPES = ("Residential", "Business")
TEAMS = ("Provisioning", "Repair", "Field Ops")
ORDER_TYPES = ("New Connection", "Repair", "Upgrade")
ORDER_STATUSES = ("Completed", "Pending", "Cancelled")
FAULT_TYPES = (
    "Line Fault",
    "No Dial Tone",
    "Slow Speed",
    "Intermittent Connection",
    "No Broadband Signal",
)
VISIT_STATUSES = ("Completed", "Missed", "Rescheduled", "Cancelled")
APPOINTMENT_SLOTS = ("AM", "PM", "All Day")
VISIT_OUTCOMES = ("Fixed", "Parts Needed", "Customer No Show", "Access Issue")

# Canonical values by table and column.
CATEGORY_COLUMNS = {
    "dim_customers": {"region": REGIONS, "customer_type": CUSTOMER_TYPES},
    "dim_engineers": {"region": REGIONS, "team": TEAMS},
    "dim_exchanges": {"region": REGIONS},
    "fact_orders": {"order_type": ORDER_TYPES, "status": ORDER_STATUSES},
    "fact_fault_tickets": {"fault_type": FAULT_TYPES},
    "fact_engineer_visits": {
        "visit_status": VISIT_STATUSES,
        "appointment_slot": APPOINTMENT_SLOTS,
        "visit_outcome": VISIT_OUTCOMES,
    },
}
