"""Meal nutrition: portion lists to per-meal nutrient totals.

A meal is a ``food:grams`` list with an optional source table. The plan for
all meals at once is: explode items (narrow), validate them against the food
master (shuffle join on food_number, then per-meal aggregation), keep the
valid meals' items (semi join on meal_id, already partitioned by it), join
items to the facts of their food and table, one row with all tags, and add
these up within each meal. Popular foods are hot join keys; adaptive
execution splits skewed join partitions.

Totals are exact decimals: ``value × grams`` is summed as DECIMAL and divided
by 100 and rounded half-up once at the end, so the result does not depend on
summation order. Values and amounts that these decimals cannot hold exactly
(from 1e10 or 1e12 up, or with very many places) are added in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.functions.portions import item_fields, portion_items

DEFAULT_TABLE = "main"
# Headline nutrients of the meal panel, in display order.
KEY_PANEL_TAGS = ["ENERC_KCAL", "PROT-", "FAT-", "CHOCDF-", "FIB-", "WATER", "NA", "K", "CA",
                  "FE", "VITC", "THIA", "RIBF"]
VALUE_DECIMAL = "decimal(18,8)"
AMOUNT_DECIMAL = "decimal(18,6)"
SUM_DECIMAL = "decimal(37,14)"  # two of them add up exactly


def _items(meal_specs: DataFrame) -> DataFrame:
    """Exploded items, carrying each meal's source table (default ``main``)."""
    table = F.coalesce(F.col("table_param"), F.lit(DEFAULT_TABLE)) if "table_param" in meal_specs.columns \
        else F.lit(DEFAULT_TABLE)
    items = meal_specs.select("meal_id", table.alias("table_id"),
                              F.posexplode(portion_items("spec")).alias("p", "item"))
    f = item_fields(F.col("item"))
    return items.select("meal_id", "table_id", (F.col("p") + 1).cast("int").alias("pos"),
                        f["food_number"].alias("food_number"), f["amount_g"].alias("amount_g"),
                        f["error"].alias("error"))


def explode_portions(meal_specs: DataFrame) -> DataFrame:
    """One row per item of every portion list, with food, grams and parse error."""
    return _items(meal_specs).drop("table_id")


def validate_items(items: DataFrame, master: DataFrame) -> DataFrame:
    """Per meal: status (first parse error, else first unknown food, else ok),
    bad_pos and item count. Parse errors win over unknown foods wherever they are."""
    known = master.select("food_number", F.lit(True).alias("_known"))
    j = items.join(known, "food_number", "left")
    parse_err = F.when(F.col("error").isNotNull(), F.struct(F.lit(0).alias("phase"), "pos", "error"))
    unknown = F.when(F.col("error").isNull() & F.col("_known").isNull(),
                     F.struct(F.lit(1).alias("phase"), "pos", F.lit("unknown_food").alias("error")))
    per_meal = j.groupBy("meal_id").agg(
        F.count("*").cast("int").alias("items"),
        F.min(F.coalesce(parse_err, unknown)).alias("bad"))
    return per_meal.select(
        "meal_id", F.coalesce(F.col("bad.error"), F.lit("ok")).alias("status"),
        F.col("bad.pos").alias("bad_pos"), "items")


def validate_portions(meal_specs: DataFrame, master: DataFrame) -> DataFrame:
    return validate_items(explode_portions(meal_specs), master)


def _exact(number: str, kind: str) -> Column:
    """The double as a decimal of this type, or null if that would change it."""
    held = F.col(number).try_cast(kind)
    return F.when(held.cast("double") == F.col(number), held)


def valid_items(meal_specs: DataFrame, master: DataFrame) -> DataFrame:
    """The items of all meals with status ``ok``; ``g`` is the exact amount, or null if there is none."""
    items = _items(meal_specs)
    ok = validate_items(items, master).where(F.col("status") == "ok").select("meal_id")
    return items.join(ok, "meal_id", "left_semi").select(
        "meal_id", "table_id", "food_number", "amount_g", _exact("amount_g", AMOUNT_DECIMAL).alias("g"))


def _defined(facts: DataFrame, definitions: DataFrame) -> DataFrame:
    """The facts of defined tags; ``v`` is the exact value, or null if there is none."""
    # Cast once per fact, before a join multiplies the rows. Tags are headers of a sheet, so few.
    return facts.join(F.broadcast(definitions.select("tag")), "tag", "left_semi").select(
        "food_number", "table_id", "tag", "value", _exact("value", VALUE_DECIMAL).alias("v"))


def contributions(meal_specs: DataFrame, master: DataFrame, facts: DataFrame,
                  definitions: DataFrame) -> DataFrame:
    """value × grams per valid item and fact of its table (before the /100): ``v_x_g``
    as an exact decimal, or else ``beyond`` as a double."""
    j = valid_items(meal_specs, master).join(_defined(facts, definitions), ["food_number", "table_id"])
    product = F.col("v") * F.col("g")
    return j.select("meal_id", "table_id", "food_number", "tag", product.alias("v_x_g"),
                    F.when(product.isNull(), F.col("value") * F.col("amount_g")).alias("beyond"))


def _summed(contributed: DataFrame, by: list[str]) -> DataFrame:
    """Exact sums of the contributions, with ``beyond`` null unless there are doubles among them."""
    return contributed.groupBy(*by).agg(F.sum("v_x_g").alias("held"), F.sum("beyond").alias("beyond"))


def _added(products: Column, kind: str) -> Column:
    """The sum per key of an array of maps from tags' places to numbers of this type."""
    none = F.lit(0).cast(kind)
    return F.aggregate(products, F.create_map().cast(f"map<int,{kind}>"), lambda total, item: F.map_zip_with(
        total, item, lambda _, a, b: (F.coalesce(a, none) + F.coalesce(b, none)).cast(kind)))


def _meal_sums(items: DataFrame, facts: DataFrame, definitions: DataFrame, by: list[str]) -> DataFrame:
    """The contributions of :func:`valid_items`, summed per tag and ``by``, which includes the meal.

    A food's facts travel as one row and are added up meal by meal, so no task holds
    a table of all its meals' nutrients. ``facts`` has one row per food, table and tag."""
    places = definitions.select("tag").distinct().withColumn("place", F.row_number().over(Window.orderBy("tag")))  # shorter than tags
    entry = F.struct("place", "v")
    rough = F.when(F.col("v").isNull(), F.struct("place", "value"))
    profiles = _defined(facts, definitions).join(F.broadcast(places), "tag").groupBy("food_number", "table_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("v").isNotNull(), entry))).alias("exact"),
        F.map_from_entries(F.collect_list(rough)).alias("rough"))
    eaten = items.join(profiles, ["food_number", "table_id"]).repartition("meal_id").groupBy(*by).agg(
        F.collect_list(F.struct("g", "amount_g", "exact", "rough")).alias("eaten"))

    held = F.transform(F.filter("eaten", lambda i: i["g"].isNotNull()), lambda i: F.transform_values(
        i["exact"], lambda _, v: (v * i["g"]).cast(SUM_DECIMAL)))
    doubles = F.transform("eaten", lambda i: F.transform_values(F.when(i["g"].isNotNull(), i["rough"]).otherwise(
        F.map_concat(i["rough"], F.transform_values(i["exact"], lambda _, v: v.cast("double")))), lambda _, v: v * i["amount_g"]))
    both = F.map_zip_with(_added(held, SUM_DECIMAL), _added(doubles, "double"), lambda _, h, b: F.struct(h.alias("held"), b.alias("beyond")))
    sums = eaten.select(*by, F.explode(both).alias("place", "sum")).join(F.broadcast(places), "place")
    return sums.select(*by, "tag", "sum.held", "sum.beyond")


def _rounded() -> Column:
    """A total of summed contributions, rounded half-up to 2 places."""
    held = F.round(F.col("held") / 100, 2).cast("double")
    both = (F.coalesce(F.col("held").cast("double"), F.lit(0.0)) + F.col("beyond")) / 100
    return F.when(F.col("beyond").isNull(), held).otherwise(F.round(both, 2))


def rounded_totals(meal_specs: DataFrame, master: DataFrame, facts: DataFrame,
                   definitions: DataFrame) -> DataFrame:
    """Per (meal_id, tag) the total ``sum(value × grams) / 100``, rounded half-up to 2 places."""
    sums = _meal_sums(valid_items(meal_specs, master), facts, definitions, ["meal_id", "table_id"])
    return sums.select("meal_id", "table_id", "tag", _rounded().alias("total"))


def _labelled(totals: DataFrame, definitions: DataFrame) -> DataFrame:
    labels = definitions.select("tag", "label_jp", "unit")
    return totals.join(F.broadcast(labels), "tag")


def meal_totals(meal_specs: DataFrame, master: DataFrame, facts: DataFrame,
                definitions: DataFrame) -> DataFrame:
    """Nutrient totals of every valid meal, rounded half-up to 2 places."""
    t = _labelled(rounded_totals(meal_specs, master, facts, definitions), definitions)
    return t.select("meal_id", "table_id", "tag", "label_jp", "unit", F.col("total").alias("value"))


def meal_key_panel(meal_specs: DataFrame, master: DataFrame, facts: DataFrame,
                   definitions: DataFrame) -> DataFrame:
    """The thirteen headline nutrients of each meal at one decimal place."""
    spark = meal_specs.sparkSession
    panel = spark.createDataFrame(
        [(t, i + 1) for i, t in enumerate(KEY_PANEL_TAGS)], "tag string, position int")
    headline = facts.join(F.broadcast(panel), "tag", "left_semi")
    totals = rounded_totals(meal_specs, master, headline, definitions).join(F.broadcast(panel), "tag")
    t = _labelled(totals, definitions)
    return t.select("meal_id", "position", "tag", "label_jp", "unit", F.round("total", 1).alias("value"))


def meal_totals_by_group(meal_specs: DataFrame, master: DataFrame, facts: DataFrame,
                         definitions: DataFrame) -> DataFrame:
    """The totals of every valid meal, divided by the food groups of its items.

    Each part is rounded by itself, so the parts may differ slightly from the meal's total.
    Foods without a group form one, with an empty name, and so do those of an unknown one."""
    groups = master.select("food_number", "group_code", "group_name")
    items = valid_items(meal_specs, master).join(groups, "food_number")
    by = ["meal_id", "table_id", "group_code", "group_name"]
    sums = _meal_sums(items, facts, definitions, by)
    totals = _labelled(sums.select(*by, "tag", _rounded().alias("value")), definitions)
    return totals.select(*by, "tag", "label_jp", "unit", "value")


def nutrient_sources(meal_specs: DataFrame, master: DataFrame, facts: DataFrame, definitions: DataFrame) -> DataFrame:
    """The foods that supply each nutrient over all valid meals, ranked, with their shares.

    ``share`` and its running sum are null where a nutrient's supplies add up to zero."""
    by = ["table_id", "tag", "food_number"]
    nutrient, none = Window.partitionBy("table_id", "tag"), F.lit(0.0)
    # A nutrient's whole supply is summed exactly too: parts that cancel out leave no remainder
    sums = _summed(contributions(meal_specs, master, facts, definitions), by)
    sums = sums.select(*by, *[F.struct("held", "beyond").alias("own"), F.struct(
        F.sum("held").over(nutrient).alias("held"), F.sum("beyond").over(nutrient).alias("beyond")).alias("whole")])

    def grams(side: str) -> Column:
        return (F.coalesce(F.col(f"{side}.held").cast("double"), none) + F.coalesce(F.col(f"{side}.beyond"), none)) / 100

    supplied = sums.select(*by, grams("own").alias("supplied"), (grams("own") / F.nullif(grams("whole"), none)).alias("share"))
    order = nutrient.orderBy(F.desc("supplied"), "food_number")
    ranked = supplied.withColumn("rank", F.row_number().over(order)).withColumn(
        "cumulative_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (ranked.join(master.select("food_number", "food_name"), "food_number").join(definitions.select("tag", "unit"), "tag")
            .select("table_id", "tag", "food_number", "food_name", "unit", "supplied", "share", "cumulative_share", "rank"))


def meal_reports(meal_specs: DataFrame, master: DataFrame, facts: DataFrame, definitions: DataFrame) -> DataFrame:
    """The whole answer to every portion list: its status and, if that is ``ok``, its foods and totals.

    Foods are in the order given, with repeats, and totals in order of tag. One bad item
    refuses the whole meal, which leaves both null; a table without facts leaves no totals."""
    items = _items(meal_specs)
    status = validate_items(items, master).select("meal_id", "status", "bad_pos")
    named = items.join(master.select("food_number", "food_name"), "food_number")
    foods = named.groupBy("meal_id").agg(F.array_sort(F.collect_list(F.struct("pos", "food_number", "food_name", "amount_g"))).alias("foods"))
    totals = meal_totals(meal_specs, master, facts, definitions).groupBy("meal_id").agg(
        F.array_sort(F.collect_list(F.struct("tag", "label_jp", "unit", "value"))).alias("totals"))
    ok = F.col("status") == "ok"
    listed = F.transform("foods", lambda f: F.struct(f["food_number"].alias("food_number"), f["food_name"].alias("food_name"), f["amount_g"].alias("amount_g")))
    none = F.array().cast(totals.schema["totals"].dataType)
    return (meal_specs.select("meal_id", F.coalesce("table_param", F.lit(DEFAULT_TABLE)).alias("table_id"))
            .join(status, "meal_id").join(foods, "meal_id", "left").join(totals, "meal_id", "left")
            .select("meal_id", "status", "bad_pos", "table_id", F.when(ok, listed).alias("foods"),
                    F.when(ok, F.coalesce("totals", none)).alias("totals")))
