WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[bits[5 * n + 1 : 5 * n + 5]::BIT::INTEGER + 1]
            FOR n IN range(32)],
           ''
       ) AS payload_digest,
       CASE WHEN page_id = first_page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_page_id, page_id) AS refers_to
FROM payloads
