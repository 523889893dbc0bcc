WITH RECURSIVE links AS (
    SELECT unnest([key_a, key_b]) AS source, unnest([key_b, key_a]) AS target
    FROM {{merchant_name_matches}}
), reachable AS (
    SELECT source AS name_key, source FROM links
    UNION
    SELECT name_key, target FROM reachable JOIN links USING (source)
), members AS (
    SELECT merchant_id, merchant, n, total,
           coalesce(component, nullif(name_key, ''), merchant_id::VARCHAR) AS component
    FROM {{merchant_name_keys}}
    LEFT JOIN (SELECT name_key, min(source) AS component FROM reachable GROUP BY ALL)
        USING (name_key)
    LEFT JOIN (
        SELECT merchant_id, count(*) AS n, sum(amount_brl) AS total FROM {{debits}} GROUP BY ALL
    ) USING (merchant_id)
)
SELECT merchant_id, min(merchant_id) OVER w AS group_id, count(*) OVER w AS group_size,
       first(merchant) OVER (w ORDER BY n DESC NULLS LAST, merchant_id) AS group_name,
       coalesce(sum(total) OVER w, 0) AS group_total
FROM members
WINDOW w AS (PARTITION BY component)
