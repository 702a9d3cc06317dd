WITH RECURSIVE cells AS (
    SELECT unnest(['line', 'product']) AS kind, unnest([line_id, product_id]) AS id,
        unnest([product_id, line_id]) AS other_id, units_produced AS units, defect_units AS defects
    FROM runs
    WHERE line_id IS NOT NULL AND product_id IS NOT NULL AND units_produced > 0
      AND defect_units BETWEEN 0 AND units_produced
),
fitted(step, factor_kind, entity_id, units_produced, defect_units, factor) AS (
    SELECT DISTINCT 0, kind, id, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM cells WHERE kind = 'line'
    UNION ALL
    SELECT step + 1, kind, id, sum(units), sum(defects),
        coalesce(sum(defects) / nullif(sum(units * factor), 0), 0)
    FROM fitted JOIN cells ON other_id = entity_id AND kind <> factor_kind
    WHERE step < 20 GROUP BY step, kind, id
)
SELECT * EXCLUDE (step) FROM fitted WHERE step >= 19
