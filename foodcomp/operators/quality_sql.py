"""DuckDB formulations of the audit checks and of several catalogue queries,
over the input tables registered as views; used to test the Spark plans.
They build on the shared snapshot CTEs (``master``, ``facts``, ``defs``)."""

from foodcomp.operators.ingest_sql import CORE_CTES
from foodcomp.operators.meals import KEY_PANEL_TAGS

MATRIX_CTES = CORE_CTES + """,
wide AS (
  SELECT food_number,
         max(value) FILTER (WHERE tag = 'WATER') AS water,
         max(value) FILTER (WHERE tag = 'PROT-') AS prot,
         max(value) FILTER (WHERE tag = 'FAT-') AS fat,
         max(value) FILTER (WHERE tag = 'CHOCDF-') AS chocdf,
         max(value) FILTER (WHERE tag = 'ASH') AS ash,
         max(value) FILTER (WHERE tag = 'ENERC_KCAL') AS kcal,
         max(value) FILTER (WHERE tag = 'CHOAVLDF-') AS choavl
  FROM facts WHERE table_id = 'main' GROUP BY food_number
),
mw AS (SELECT m.food_number, m.food_name, w.* EXCLUDE (food_number)
       FROM master m LEFT JOIN wide w USING (food_number))
"""

CHECK_NEGATIVE_VALUES_SQL = CORE_CTES + """
SELECT f.food_number, m.food_name, f.table_id, f.tag, d.label_jp,
       'negative_value' AS check_name, 'ERROR' AS severity, f.value AS observed
FROM facts f JOIN defs d ON f.tag = d.tag JOIN master m ON m.food_number = f.food_number
WHERE f.value < 0"""

CHECK_MASS_BALANCE_SQL = MATRIX_CTES + """
SELECT food_number, food_name, 'mass_balance' AS check_name,
       CASE WHEN round(abs(water + prot + fat + chocdf + ash - 100), 9) > 10 THEN 'ERROR' ELSE 'WARNING' END
         AS severity,
       water + prot + fat + chocdf + ash AS observed, 100.0 AS expected
FROM mw WHERE round(abs(water + prot + fat + chocdf + ash - 100), 9) > 5"""

CHECK_ENERGY_CONSISTENCY_SQL = MATRIX_CTES + """,
calc AS (SELECT *, 4 * prot + 9 * fat + 4 * choavl AS c FROM mw
         WHERE kcal IS NOT NULL AND prot IS NOT NULL AND fat IS NOT NULL AND choavl IS NOT NULL)
SELECT food_number, food_name, 'energy_consistency' AS check_name,
       CASE WHEN round(abs(kcal - c) / c, 9) > 0.5 THEN 'ERROR' ELSE 'WARNING' END AS severity,
       kcal AS observed, c AS expected, abs(kcal - c) / c AS ratio
FROM calc WHERE kcal <> 0 AND c <> 0 AND round(abs(kcal - c) / c, 9) > 0.2"""

CHECK_ZERO_ENERGY_SQL = MATRIX_CTES + """
SELECT food_number, food_name, 'zero_energy_with_macros' AS check_name, 'ERROR' AS severity
FROM mw WHERE kcal = 0 AND (prot > 0 OR fat > 0 OR chocdf > 0)"""

CHECK_ESTIMATED_SHARE_SQL = CORE_CTES + """,
s AS (SELECT table_id, count(*) AS total, count(*) FILTER (WHERE estimated) AS estimated
      FROM facts GROUP BY table_id)
SELECT table_id, total, estimated,
       round((100 * estimated)::DECIMAL(20, 0) / total::DECIMAL(20, 0), 1)::DOUBLE AS pct,
       CASE WHEN round((100 * estimated)::DECIMAL(20, 0) / total::DECIMAL(20, 0), 1) > 50
            THEN 'INFO' END AS severity
FROM s"""

CHECK_OUTLIERS_SQL = CORE_CTES + """,
st AS (SELECT tag, avg(value) + 5 * stddev_pop(value) AS threshold FROM facts
       WHERE table_id = 'main' AND tag IN ('ENERC_KCAL', 'PROT-', 'FAT-', 'WATER')
       GROUP BY tag HAVING stddev_pop(value) > 0)
SELECT f.food_number, m.food_name, f.tag, 'outlier' AS check_name, 'WARNING' AS severity,
       f.value AS observed, st.threshold AS expected
FROM facts f JOIN st ON f.tag = st.tag JOIN master m ON m.food_number = f.food_number
WHERE f.table_id = 'main' AND f.value > st.threshold"""

LIST_NUTRIENT_DEFS_SQL = CORE_CTES + """
SELECT row_number() OVER (ORDER BY table_id, tag) AS position, tag, table_id, label_jp, label_en,
       unit, count(*) OVER () AS count
FROM defs"""

GROUP_NUTRIENT_MEANS_SQL = CORE_CTES + """
SELECT m.group_code, f.tag, count(*) AS foods, avg(f.value) AS mean_value,
       min(f.value) AS min_value, max(f.value) AS max_value
FROM facts f JOIN master m USING (food_number)
WHERE f.table_id = 'main' GROUP BY m.group_code, f.tag"""

RANK_ALL_NUTRIENTS_SQL = CORE_CTES + """
SELECT f.table_id, f.tag,
       row_number() OVER (PARTITION BY f.table_id, f.tag ORDER BY f.value DESC, f.food_number)::INT
         AS rank,
       f.food_number, m.food_name, f.value, d.label_jp, d.unit
FROM facts f JOIN master m USING (food_number) LEFT JOIN defs d ON d.tag = f.tag
QUALIFY rank <= 10"""

NUTRIENT_RANKING_SQL = CORE_CTES + """
SELECT row_number() OVER (ORDER BY f.value DESC, f.food_number)::INT AS rank, f.food_number,
       m.food_name, m.group_name, f.value, f.estimated
FROM facts f JOIN master m USING (food_number)
WHERE f.tag = 'ENERC_KCAL' AND f.table_id = 'main'
QUALIFY rank <= 20"""

RECONCILE_WITH_SOURCE_SQL = CORE_CTES + """
SELECT c.path, c.row_idx, c.food_number, c.food_name AS source_name,
       CASE WHEN m.food_number IS NULL THEN 'missing'
            WHEN m.food_name IS DISTINCT FROM c.food_name OR c.food_name IS NULL THEN 'name_mismatch'
            WHEN m.base_name IS NULL OR m.base_name = '' OR NOT contains(m.food_name, m.base_name)
              THEN 'bad_base_name'
            ELSE 'pass' END AS status
FROM clean c LEFT JOIN master m USING (food_number)
WHERE c.table_id = 'main'"""

DATASET_STATS_SQL = CORE_CTES + """
SELECT (SELECT count(*) FROM master) AS foods, (SELECT count(*) FROM defs) AS nutrient_tags,
       count(*) AS facts, count(*) FILTER (WHERE estimated) AS estimated_facts,
       CASE WHEN count(*) > 0 THEN round((100 * count(*) FILTER (WHERE estimated))::DECIMAL(20, 0)
                                         / count(*)::DECIMAL(20, 0), 1)::DOUBLE END AS estimated_pct,
       (SELECT list(table_id ORDER BY priority) FROM sheet_layouts) AS tables
FROM facts"""

_ISSUES = MATRIX_CTES + """,
est AS (SELECT table_id, round((100 * count(*) FILTER (WHERE estimated))::DECIMAL(20, 0)
                               / count(*)::DECIMAL(20, 0), 1)::DOUBLE AS pct
        FROM facts GROUP BY table_id),
st AS (SELECT tag, avg(value) + 5 * stddev_pop(value) AS threshold FROM facts
       WHERE table_id = 'main' AND tag IN ('ENERC_KCAL', 'PROT-', 'FAT-', 'WATER')
       GROUP BY tag HAVING stddev_pop(value) > 0),
issues AS (
  SELECT 'negative_value' AS check_name, 'ERROR' AS severity, f.food_number, m.food_name,
         f.table_id, f.tag, f.value AS observed, NULL::DOUBLE AS expected
  FROM facts f JOIN defs d ON f.tag = d.tag JOIN master m ON m.food_number = f.food_number
  WHERE f.value < 0
  UNION ALL
  SELECT 'mass_balance',
         CASE WHEN round(abs(water + prot + fat + chocdf + ash - 100), 9) > 10 THEN 'ERROR' ELSE 'WARNING' END,
         food_number, food_name, 'main', NULL, water + prot + fat + chocdf + ash, 100.0
  FROM mw WHERE round(abs(water + prot + fat + chocdf + ash - 100), 9) > 5
  UNION ALL
  SELECT 'energy_consistency',
         CASE WHEN round(abs(kcal - c) / c, 9) > 0.5 THEN 'ERROR' ELSE 'WARNING' END,
         food_number, food_name, 'main', NULL, kcal, c
  FROM (SELECT *, 4 * prot + 9 * fat + 4 * choavl AS c FROM mw
        WHERE kcal IS NOT NULL AND prot IS NOT NULL AND fat IS NOT NULL AND choavl IS NOT NULL)
  WHERE kcal <> 0 AND c <> 0 AND round(abs(kcal - c) / c, 9) > 0.2
  UNION ALL
  SELECT 'zero_energy_with_macros', 'ERROR', food_number, food_name, 'main', NULL, NULL, NULL
  FROM mw WHERE kcal = 0 AND (prot > 0 OR fat > 0 OR chocdf > 0)
  UNION ALL
  SELECT 'high_estimated_ratio', 'INFO', '-', 'テーブル:' || table_id, table_id, NULL, pct, NULL
  FROM est WHERE pct > 50
  UNION ALL
  SELECT 'outlier', 'WARNING', f.food_number, m.food_name, 'main', f.tag, f.value, st.threshold
  FROM facts f JOIN st ON f.tag = st.tag JOIN master m ON m.food_number = f.food_number
  WHERE f.table_id = 'main' AND f.value > st.threshold
)
"""

QUALITY_ISSUES_SQL = _ISSUES + "SELECT * FROM issues"

QUALITY_SUMMARY_SQL = _ISSUES + """
SELECT count(*) FILTER (WHERE severity = 'ERROR') AS errors,
       count(*) FILTER (WHERE severity = 'WARNING') AS warnings,
       count(*) FILTER (WHERE severity = 'INFO') AS infos, count(*) AS total,
       count(*) FILTER (WHERE severity = 'ERROR') = 0 AS passed
FROM issues"""

FILTER_FOODS_SQL = CORE_CTES + "SELECT * FROM master"

PAGE_FOODS_SQL = CORE_CTES + """
SELECT row_number() OVER (ORDER BY food_number) AS position, food_number, food_name, group_code,
       count(*) OVER () AS total
FROM master QUALIFY position <= 50"""

FOOD_PROFILE_SQL = CORE_CTES + """,
per_food AS (
  SELECT f.food_number,
         list({'table_id': f.table_id, 'tag': f.tag, 'label_jp': d.label_jp, 'unit': d.unit,
               'value': f.value, 'estimated': f.estimated} ORDER BY f.table_id, f.tag) AS nutrients
  FROM facts f JOIN defs d ON f.tag = d.tag GROUP BY f.food_number
)
SELECT m.food_number, m.food_name, m.group_name, coalesce(p.nutrients, []) AS nutrients
FROM master m LEFT JOIN per_food p USING (food_number)"""

UNION_SOURCE_TABLES_SQL = CORE_CTES + """
SELECT path, row_idx, col_idx, food_number, tag, value, estimated, table_id FROM unpivoted"""

NUTRIENT_MATRIX_SQL = CORE_CTES + """
SELECT m.food_number, m.food_name, """ + ", ".join(
    f"""max(f.value) FILTER (WHERE f.tag = '{t}') AS "{t}\"""" for t in KEY_PANEL_TAGS) + """
FROM master m LEFT JOIN facts f ON f.food_number = m.food_number AND f.table_id = 'main' GROUP BY ALL"""
