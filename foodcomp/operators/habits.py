"""What people eat together: dietary patterns of meals, and foods that are often combined."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.operators import meals
from foodcomp.session import ensure_checkpoint_dir

ENERGY = "ENERC_KCAL"
#: How often clustering starts anew, with another seed, if it leaves a pattern without meals.
TRIES = 20
#: Meals for each task of the search for frequent sets, whatever their number.
TREE_MEALS = 20_000


def energy_profiles(by_group: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """(meal_id, profile) and the food groups: each group's share of the meal's energy, in their order.

    Meals without energy, or with a group that supplies less than none, have no profile."""
    energy = by_group.where((F.col("table_id") == meals.DEFAULT_TABLE) & (F.col("tag") == ENERGY)).select("meal_id", "group_code", "value")
    groups = sorted((r.group_code for r in energy.select("group_code").distinct().collect()), key=lambda g: (g is not None, g))  # a dictionary's codes
    # the share of one group, or 0; a group without a code is its own
    parts = [F.sum(F.when(F.col("group_code").eqNullSafe(F.lit(g)), F.col("value")).otherwise(0.0)) for g in groups]
    whole = energy.groupBy("meal_id").agg(F.min("value").alias("least"), F.sum("value").alias("sum"), F.array(*parts).alias("parts"))
    profile = F.transform("parts", lambda part: part / F.col("sum"))
    return whole.where("least >= 0 and sum > 0").select("meal_id", profile.alias("profile")), groups


def clustered(profiles: DataFrame, k: int) -> DataFrame:
    """``profiles`` and ``cluster``: ``k`` clusters, or one for each distinct profile if those are fewer."""
    spark = profiles.sparkSession
    distinct = profiles.groupBy("profile").agg(F.count("*").cast("double").alias("meals")).checkpoint()
    few = distinct.limit(k + 1).collect()
    if len(few) <= k:
        numbered = spark.createDataFrame([(r.profile, i) for i, r in enumerate(few)], "profile array<double>, cluster int")
        return profiles.join(numbered, "profile")
    if k == 1:
        return profiles.withColumn("cluster", F.lit(0))
    points = distinct.select(array_to_vector("profile").alias("point"), "meals")
    for seed in range(TRIES):
        model = KMeans(k=k, featuresCol="point", predictionCol="cluster", weightCol="meals", maxIter=200, tol=1e-6, seed=seed).fit(points)
        if model.transform(points).select("cluster").distinct().count() == k:
            return model.transform(profiles.withColumn("point", array_to_vector("profile"))).drop("point")
    raise RuntimeError(f"no division into {k} patterns found in {TRIES} tries")


def dietary_patterns(meal_specs: DataFrame, master: DataFrame, facts: DataFrame, definitions: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Valid meals by the food groups that supply their energy, and what marks each pattern.

    The first result is (meal_id, pattern, distance): patterns are numbered by falling number of
    meals, and ``distance`` is that of the meal's shares from its pattern's mean shares. The second
    is (pattern, meals, group_code, share), with a row for each pattern and food group."""
    ensure_checkpoint_dir(meal_specs.sparkSession)
    energy = F.col("tag") == ENERGY
    profiles, groups = energy_profiles(meals.meal_totals_by_group(meal_specs, master, facts.where(energy), definitions.where(energy)).checkpoint())
    if not groups:
        nothing = profiles.select("meal_id", F.lit(0).alias("pattern"), F.lit(0.0).alias("distance"))
        return nothing, nothing.select("pattern", F.lit(0).cast("long").alias("meals"), F.lit("").alias("group_code"), F.lit(0.0).alias("share"))
    found = clustered(profiles.checkpoint(), k).checkpoint()
    centres = found.groupBy("cluster").agg(F.count("*").alias("meals"), Summarizer.mean(array_to_vector("profile")).alias("mean"))
    order = Window.orderBy(F.desc("meals"), "cluster")  # over at most k rows
    centres = centres.select("cluster", "meals", vector_to_array("mean").alias("mean"), F.row_number().over(order).alias("pattern")).checkpoint()
    squares = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    codes = F.array(*[F.lit(g).cast("string") for g in groups])
    shares = centres.select("pattern", "meals", F.explode(F.arrays_zip(codes.alias("group_code"), F.col("mean").alias("share"))).alias("s"))
    return found.join(centres, "cluster").select("meal_id", "pattern", distance.alias("distance")), shares.select("pattern", "meals", "s.group_code", "s.share")


def food_combinations(meal_specs: DataFrame, master: DataFrame, min_meals: int = 5) -> DataFrame:
    """Every set of two or more foods that at least ``min_meals`` valid meals contain, with its cohesion.

    A set is left out if a larger one is found in just as many meals. ``cohesion`` is the part of the
    meals with the set's most frequent food that hold the whole set. The number of sets can double
    with each food that ``min_meals`` meals have in common, so this is for meals, not for menus of a week."""
    ensure_checkpoint_dir(meal_specs.sparkSession)
    items = meals.explode_portions(meal_specs)
    valid = meals.validate_items(items, master).where("status = 'ok'")
    baskets = items.join(valid, "meal_id", "left_semi").groupBy("meal_id").agg(F.collect_set("food_number").alias("items")).checkpoint()
    n = baskets.count()
    support = min(1.0, (min_meals - 0.5) / max(n, 1))  # half a meal less, as the least count is rounded up
    # a task keeps its meals, and those of its share of the foods, as a tree in memory
    parts = max(baskets.rdd.getNumPartitions(), -(-n // TREE_MEALS), 1)
    frequent = FPGrowth(itemsCol="items", minSupport=support, numPartitions=parts).fit(baskets.repartition(parts)).freqItemsets
    sets = frequent.where(F.col("freq") >= min_meals).select(F.array_sort("items").alias("items"), F.col("freq").alias("meals")).checkpoint()

    # a larger set with the same count implies one that is larger by a single food
    smaller = sets.where(F.size("items") > 2).select(
        F.explode(F.transform("items", lambda food: F.array_remove("items", food))).alias("items"), "meals")
    closed = sets.where(F.size("items") > 1).join(smaller, ["items", "meals"], "left_anti")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("food_number"), F.col("meals").alias("alone"))
    named = (closed.select("items", "meals", F.explode("items").alias("food_number")).join(single, "food_number")
             .join(master.select("food_number", "food_name"), "food_number").groupBy("items", "meals")
             .agg(F.array_sort(F.collect_list(F.struct("food_number", "food_name"))).alias("named"), F.max("alone").alias("most")))
    return named.select(F.array_join("items", ",").alias("foods"), F.col("named.food_name").alias("food_names"), F.size("items").alias("size"),
                        "meals", (F.col("meals") / F.col("most")).alias("cohesion"))
