"""Seeded synthetic tables of any size for test warehouses, generated on the executors."""
