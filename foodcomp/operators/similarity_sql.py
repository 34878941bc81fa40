"""DuckDB formulation of the nearest foods: every pair of foods of a group is compared."""

from foodcomp.operators.ingest_sql import CORE_CTES

FOOD_SIMILARITY_SQL = CORE_CTES + """,
known AS (
  SELECT m.food_number, m.group_code, m.food_name, f.tag, f.value
  FROM facts f JOIN master m USING (food_number) WHERE f.table_id = 'main'
),
standard AS (
  SELECT food_number, tag, (value - avg(value) OVER t) / nullif(stddev_pop(value) OVER t, 0) AS z
  FROM known WINDOW t AS (PARTITION BY tag)
  QUALIFY min(value) OVER t < max(value) OVER t
),
foods AS (SELECT DISTINCT food_number, group_code, food_name FROM known),
profiles AS (
  SELECT f.food_number, f.group_code, f.food_name, list(coalesce(s.z, 0) ORDER BY t.tag) AS profile
  FROM foods f CROSS JOIN (SELECT DISTINCT tag FROM standard) t
  LEFT JOIN standard s ON s.food_number = f.food_number AND s.tag = t.tag GROUP BY ALL
),
pairs AS (
  SELECT a.food_number, b.food_number AS similar_food_number, b.food_name AS similar_food_name,
         round(list_distance(a.profile, b.profile), 6) AS distance
  FROM profiles a JOIN profiles b
    ON a.group_code IS NOT DISTINCT FROM b.group_code AND a.food_number <> b.food_number
)
SELECT food_number, (row_number() OVER (PARTITION BY food_number ORDER BY distance, similar_food_number))::INT AS rank,
       similar_food_number, similar_food_name, distance
FROM pairs QUALIFY rank <= 10"""
