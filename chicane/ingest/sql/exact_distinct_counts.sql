-- uses: record_fields
SELECT endpoint, field_name, count(text) AS filled, count(DISTINCT text) AS distinct_values
FROM record_fields GROUP BY ALL
