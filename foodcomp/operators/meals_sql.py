"""DuckDB formulations of the meal results (portion parsing, validation,
totals), over the input tables registered as views; used to test the Spark
plans."""

from foodcomp.functions.text import WHITESPACE_CHARS
from foodcomp.operators.ingest_sql import CORE_CTES, _DEC

_WS_LIT = "'" + WHITESPACE_CHARS + "'"

MEAL_CTES = CORE_CTES + f""",
items_raw AS (
  SELECT meal_id, coalesce(table_param, 'main') AS table_id,
         unnest(generate_series(1, len(string_split(spec, ',')))) AS pos,
         string_split(spec, ',') AS parts
  FROM meal_specs
),
items_t AS (
  SELECT meal_id, table_id, pos::INT AS pos,
         string_split(trim(parts[pos], {_WS_LIT}), ':') AS kv
  FROM items_raw
),
items AS (
  SELECT meal_id, table_id, pos,
         CASE WHEN len(kv) = 2 THEN trim(kv[1], {_WS_LIT}) END AS food_number,
         CASE WHEN len(kv) = 2 AND regexp_full_match(trim(kv[2], {_WS_LIT}), '{_DEC}')
              THEN trim(kv[2], {_WS_LIT})::DOUBLE END AS amount_g,
         CASE WHEN len(kv) <> 2 THEN 'format'
              WHEN NOT regexp_full_match(trim(kv[2], {_WS_LIT}), '{_DEC}') THEN 'amount' END AS error
  FROM items_t
),
item_status AS (
  SELECT i.*, m.food_number IS NOT NULL AS known
  FROM items i LEFT JOIN (SELECT food_number FROM master) m USING (food_number)
),
meal_status AS (
  SELECT meal_id, count(*)::INT AS items,
         coalesce(min(CASE WHEN error IS NOT NULL THEN pos END),
                  min(CASE WHEN NOT known THEN pos END)) AS bad_pos,
         CASE WHEN count(error) > 0 THEN arg_min(error, CASE WHEN error IS NOT NULL THEN pos END)
              WHEN count(*) FILTER (WHERE NOT known) > 0 THEN 'unknown_food'
              ELSE 'ok' END AS status
  FROM item_status GROUP BY meal_id
),
totals AS (
  SELECT i.meal_id, i.table_id, f.tag,
         round(sum(f.value::DECIMAL(20, 8) * i.amount_g::DECIMAL(18, 6)), 0) AS total_x100
  FROM items i
  JOIN meal_status s ON i.meal_id = s.meal_id AND s.status = 'ok'
  JOIN facts f ON f.food_number = i.food_number AND f.table_id = i.table_id
  JOIN defs d ON d.tag = f.tag
  GROUP BY ALL
)
"""

EXPLODE_PORTIONS_SQL = MEAL_CTES + """
SELECT meal_id, pos, CASE WHEN error = 'format' THEN NULL ELSE food_number END AS food_number,
       amount_g, error FROM items"""

VALIDATE_PORTIONS_SQL = MEAL_CTES + """
SELECT meal_id, status, CASE WHEN status = 'ok' THEN NULL ELSE bad_pos END AS bad_pos, items
FROM meal_status"""

MEAL_TOTALS_SQL = MEAL_CTES + """
SELECT t.meal_id, t.table_id, t.tag, d.label_jp, d.unit, t.total_x100::DOUBLE / 100 AS value
FROM totals t JOIN defs d ON t.tag = d.tag"""

# Headline nutrients of the meal panel, in display order.
_PANEL = ["ENERC_KCAL", "PROT-", "FAT-", "CHOCDF-", "FIB-", "WATER", "NA", "K", "CA", "FE", "VITC",
          "THIA", "RIBF"]

MEAL_KEY_PANEL_SQL = MEAL_CTES + f""",
panel AS (SELECT unnest({_PANEL!r}) AS tag, unnest(range(1, {len(_PANEL) + 1})) AS position)
SELECT t.meal_id, p.position::INT AS position, t.tag, d.label_jp, d.unit,
       round(round(t.total_x100 / 100, 2), 1)::DOUBLE AS value
FROM totals t JOIN panel p ON t.tag = p.tag JOIN defs d ON t.tag = d.tag"""

_SUPPLIES = MEAL_CTES + """,
supplies AS (
  SELECT i.meal_id, i.table_id, i.food_number, m.food_name, m.group_code, m.group_name, f.tag, d.label_jp, d.unit,
         f.value::DECIMAL(20, 8) * i.amount_g::DECIMAL(18, 6) AS x100
  FROM items i
  JOIN meal_status s ON i.meal_id = s.meal_id AND s.status = 'ok'
  JOIN facts f ON f.food_number = i.food_number AND f.table_id = i.table_id
  JOIN defs d ON d.tag = f.tag JOIN master m ON m.food_number = i.food_number
)"""

MEAL_TOTALS_BY_GROUP_SQL = _SUPPLIES + """
SELECT meal_id, table_id, group_code, group_name, tag, label_jp, unit, round(sum(x100), 0)::DOUBLE / 100 AS value
FROM supplies GROUP BY ALL"""

NUTRIENT_SOURCES_SQL = _SUPPLIES + """,
foods AS (SELECT table_id, tag, food_number, food_name, unit, sum(x100) AS x100 FROM supplies GROUP BY ALL),
shares AS (
  SELECT table_id, tag, food_number, food_name, unit, x100::DOUBLE / 100 AS supplied,
         x100::DOUBLE / nullif(sum(x100) OVER (PARTITION BY table_id, tag), 0)::DOUBLE AS share
  FROM foods
)
SELECT *, sum(share) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_share, (row_number() OVER w)::INT AS rank
FROM shares WINDOW w AS (PARTITION BY table_id, tag ORDER BY supplied DESC, food_number)"""

MEAL_REPORTS_SQL = MEAL_CTES + """,
lists AS (
  SELECT i.meal_id, list({food_number: i.food_number, food_name: m.food_name, amount_g: i.amount_g} ORDER BY i.pos) AS foods
  FROM items i JOIN master m USING (food_number) GROUP BY i.meal_id
),
sums AS (
  SELECT t.meal_id, list({tag: t.tag, label_jp: d.label_jp, unit: d.unit, value: t.total_x100::DOUBLE / 100} ORDER BY t.tag) AS totals
  FROM totals t JOIN defs d ON t.tag = d.tag GROUP BY t.meal_id
)
SELECT q.meal_id, s.status, CASE WHEN s.status <> 'ok' THEN s.bad_pos END AS bad_pos, coalesce(q.table_param, 'main') AS table_id,
       CASE WHEN s.status = 'ok' THEN l.foods END AS foods, CASE WHEN s.status = 'ok' THEN coalesce(t.totals, []) END AS totals
FROM meal_specs q JOIN meal_status s USING (meal_id) LEFT JOIN lists l USING (meal_id) LEFT JOIN sums t USING (meal_id)"""

# Every subset of every meal is counted, by the bits of a number.
FOOD_COMBINATIONS_SQL = MEAL_CTES + """,
baskets AS (
  SELECT i.meal_id, list_sort(list(DISTINCT i.food_number)) AS eaten
  FROM items i JOIN meal_status s ON i.meal_id = s.meal_id AND s.status = 'ok' GROUP BY ALL
),
subsets AS (SELECT eaten, unnest(generate_series(1, (1::BIGINT << len(eaten)) - 1)) AS bits FROM baskets),
sets AS (
  SELECT list_filter(eaten, lambda f, i: (bits >> (i - 1)) & 1 = 1) AS chosen, count(*) AS meals
  FROM subsets GROUP BY ALL HAVING count(*) >= 5
),
closed AS (
  SELECT * FROM sets a WHERE len(chosen) > 1 AND NOT EXISTS (
    SELECT 1 FROM sets b WHERE b.meals = a.meals AND len(b.chosen) > len(a.chosen) AND list_has_all(b.chosen, a.chosen))
),
members AS (SELECT chosen, meals, unnest(chosen) AS food_number FROM closed)
SELECT array_to_string(c.chosen, ',') AS foods, list(m.food_name ORDER BY food_number) AS food_names,
       len(c.chosen)::INT AS size, c.meals, c.meals / max(s.meals) AS cohesion
FROM members c JOIN master m USING (food_number) JOIN sets s ON s.chosen = [food_number]
GROUP BY c.chosen, c.meals"""
