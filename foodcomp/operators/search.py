"""Search aliases, token index and food search.

Aliases per food come from name variants, synonym-dictionary matches and
compounds of matched synonyms. Search answers a whole table of queries at
once; every stage returns ``(query_id, rank, food_number)`` with the first
matches in binary food_number order.

Query texts repeat (popular searches), so each stage works on the distinct
texts and joins the answers back to query ids. Substring stages use the
n-gram candidate index of :mod:`foodcomp.functions.grams`; the token stage
is an equi-join on tokens checked with the rarest token first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodcomp.functions import grams, names
from foodcomp.functions.text import WS, collapse_ws, contains_pattern, fold_ascii
from foodcomp.session import ensure_checkpoint_dir

BRACKETS = "＜＞（）［］"
DEFAULT_KEYWORD_LIMIT = 20
STAGE_LIMIT = 5
# A token: a maximal run of letters, digits or private-use characters.
TOKEN_RE = r"[\p{L}\p{N}\p{Co}]+"


# -- aliases ----------------------------------------------------------------

def name_variants(master: DataFrame) -> DataFrame:
    """Five name-based aliases per food: clean, base, no_space, group, category."""
    f = names.facets(F.col("food_name"))
    clean = collapse_ws(F.translate(F.col("food_name"), BRACKETS, ""))
    no_space = F.translate(F.translate(F.col("food_name"), "　 ", ""), BRACKETS, "")
    kinds = F.array(
        F.struct(clean.alias("alias"), F.lit("clean").alias("kind")),
        F.struct(f["base_name"].alias("alias"), F.lit("base").alias("kind")),
        F.struct(no_space.alias("alias"), F.lit("no_space").alias("kind")),
        F.struct(F.col("group_name").alias("alias"), F.lit("group").alias("kind")),
        F.struct(F.replace(f["category"], F.lit("類"), F.lit("")).alias("alias"),
                 F.lit("category").alias("kind")))
    rows = master.select("food_number", F.inline(kinds))
    return rows.where(F.col("alias").isNotNull() & (F.col("alias") != "")).distinct()


def term_matches(master: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(food_number, term, in_lower): dictionary terms found in a food name or its
    lower-case form, with whether the term is in the lower-case form."""
    docs = master.select("food_number", F.col("food_name").alias("name"),
                         F.lower("food_name").alias("lname"))
    post = grams.postings(docs, ["food_number"], F.array_distinct(F.concat(
        grams.index_grams(F.col("name")), grams.index_grams(F.col("lname")))))
    terms = synonyms.select("term").distinct().where(F.length("term") > 0)
    pats = terms.select("term", F.explode(grams.literal_grams(F.col("term"))).alias("gram"))
    cand = grams.candidates(post, pats, ["term"], ["food_number"])
    j = cand.join(docs, "food_number")
    in_name = F.instr("name", F.col("term")) > 0
    in_lower = F.instr("lname", F.col("term")) > 0
    return j.where(in_name | in_lower).select("food_number", "term", in_lower.alias("in_lower"))


def synonym_aliases(matches: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Every synonym of every matched term (``matches`` from :func:`term_matches`)."""
    syn = synonyms.distinct()
    return matches.join(syn, "term").select("food_number", "term", "synonym").distinct()


def compound_aliases(matches: DataFrame, synonyms: DataFrame) -> DataFrame:
    """For matched terms a ≠ b of one food (b found in the lower-case name), every
    synonym v of a and w of b give the aliases v+w and w+v."""
    m = matches
    a = m.select("food_number", F.col("term").alias("ta"))
    b = m.where("in_lower").select("food_number", F.col("term").alias("tb"))
    pairs = a.join(b, "food_number").where(F.col("ta") != F.col("tb"))
    syn = synonyms.distinct()
    sa = syn.select(F.col("term").alias("ta"), F.col("synonym").alias("v"))
    sb = syn.select(F.col("term").alias("tb"), F.col("synonym").alias("w"))
    j = pairs.join(sa, "ta").join(sb, "tb")
    both = F.array(F.concat("v", "w"), F.concat("w", "v"))
    return j.select("food_number", F.explode(both).alias("alias")).distinct()


def build_aliases(master: DataFrame, matches: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Distinct (food_number, alias) of all sources, aliases longer than one character."""
    parts = (name_variants(master).select("food_number", "alias")
             .unionByName(synonym_aliases(matches, synonyms).select(
                 "food_number", F.col("synonym").alias("alias")))
             .unionByName(compound_aliases(matches, synonyms)))
    return parts.where(F.length("alias") > 1).distinct()


def alias_stats(aliases: DataFrame, master: DataFrame) -> DataFrame:
    n_alias = aliases.select(F.count("*")).scalar()
    return master.agg(F.count("*").alias("foods")).select(
        n_alias.alias("aliases"), "foods",
        F.when(F.col("foods") > 0, n_alias / F.col("foods")).cast("double").alias("mean_per_food"))


def tokens(text: Column) -> Column:
    """Runs of letters and digits, then in lower case: lowering first could split a letter."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_RE), 0), F.lower)


def search_tokens(master: DataFrame, aliases: DataFrame) -> DataFrame:
    """(token, food_number) postings over key, name and aliases."""
    own = master.select("food_number", F.concat(tokens(F.col("food_number")),
                                                 tokens(F.col("food_name"))).alias("t"))
    al = aliases.select("food_number", tokens(F.col("alias")).alias("t"))
    both = own.unionByName(al)
    return both.select(F.explode("t").alias("token"), "food_number").distinct()


# -- query side -------------------------------------------------------------

def _texts(search_queries: DataFrame) -> DataFrame:
    return search_queries.select("query").distinct()


def largest_limit(search_queries: DataFrame) -> int:
    """The most foods that any query asks for."""
    return max(search_queries.agg(F.max("limit_param")).first()[0] or 0, DEFAULT_KEYWORD_LIMIT)


def _rank(matches: DataFrame, cap: int) -> DataFrame:
    """Number matches per query text by food_number, keeping the ``cap`` that a query can ask
    for (a literal bound, so Spark limits each group before the shuffle)."""
    w = Window.partitionBy("query").orderBy("food_number")
    return matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)


def _per_query(search_queries: DataFrame, ranked: DataFrame, limit: Column) -> DataFrame:
    q = search_queries.select("query_id", "query", limit.alias("_lim"))
    j = q.join(ranked, "query").where(F.col("rank") <= F.col("_lim"))
    return j.select("query_id", F.col("rank").cast("int"), "food_number")


def _universal_top(texts: DataFrame, lengths: DataFrame, cap: int) -> DataFrame:
    """Matches of wildcard-only patterns: a text with k ``_`` and no literal
    character is contained in any field at least k characters long.

    ``lengths`` holds (food_number, maxlen). Only the first ``cap`` foods
    per length can be among the first ``cap`` of any ``maxlen >= k`` set, so
    the join runs over that bounded set."""
    per_len = Window.partitionBy("maxlen").orderBy("food_number")
    bounded = (lengths.withColumn("_r", F.row_number().over(per_len))
               .where(F.col("_r") <= cap).drop("_r"))
    # Both sides are bounded: the distinct k values (by the longest pattern) and
    # ``cap`` foods per distinct length; the answers join back on k.
    ks = texts.select("k").distinct()
    per_k = ks.join(bounded, F.col("maxlen") >= F.col("k")).select("k", "food_number")
    return texts.select("query", "k").join(per_k, "k").select("query", "food_number")


def _like_matches(texts: DataFrame, docs: DataFrame, fields: list[str], cap: int) -> DataFrame:
    """(query, food_number) where any of ``fields`` of a doc row contains the query
    under LIKE rules (``%``, ``_``, no escape, A-Z folded); for wildcard-only queries
    at least the first ``cap`` foods."""
    q = texts.select("query", fold_ascii(F.col("query")).alias("fq"))
    q = q.withColumn("g", grams.pattern_grams(F.col("fq")))
    folded = docs.select("food_number", *[fold_ascii(F.col(c)).alias(c) for c in fields])
    post = grams.postings(folded, ["food_number"], F.array_distinct(F.flatten(F.array(
        *[grams.index_grams(F.col(c)) for c in fields]))))
    lit_q = q.where(F.size("g") > 0)
    pats = lit_q.select("query", F.explode("g").alias("gram"))
    cand = grams.candidates(post, pats, ["query"], ["food_number"]).distinct()
    j = cand.join(lit_q.select("query", "fq"), "query").join(folded, "food_number")
    hit = F.lit(False)
    for c in fields:
        hit = hit | F.coalesce(contains_pattern(F.col(c), F.col("fq")), F.lit(False))
    literal = j.where(hit).select("query", "food_number")
    universal = q.where(F.size("g") == 0).select(
        "query", F.length(F.regexp_replace("fq", "%", "")).alias("k"))
    lengths = docs.groupBy("food_number").agg(F.max(F.greatest(
        *[F.coalesce(F.length(c), F.lit(-1)) for c in fields], F.lit(-1))).alias("maxlen"))
    return literal.unionByName(_universal_top(universal, lengths, cap)).distinct()


def keyword_search(search_queries: DataFrame, master: DataFrame) -> DataFrame:
    """Foods whose name, base name or category contains the query, first
    ``limit_param`` (default 20) by food_number, with total = rows returned."""
    cap = largest_limit(search_queries)
    m = _like_matches(_texts(search_queries), master, ["food_name", "base_name", "category"], cap)
    limit = F.coalesce(F.col("limit_param"), F.lit(DEFAULT_KEYWORD_LIMIT))
    out = _per_query(search_queries, _rank(m, cap), limit)
    total = F.count("*").over(Window.partitionBy("query_id"))
    names_ = master.select("food_number", "food_name")
    return out.join(names_, "food_number").select(
        "query_id", "rank", "food_number", "food_name", total.cast("int").alias("total"))


def _token_matches(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """(query, food_number) where the postings hold every distinct query token."""
    qt = texts.select("query", F.explode(F.array_distinct(tokens(F.col("query")))).alias("token"))
    n = qt.groupBy("query").agg(F.count("*").alias("n_tokens"))
    freq = postings.groupBy("token").agg(F.count("*").alias("df"))
    rarest = qt.join(freq, "token", "left").withColumn("df", F.coalesce("df", F.lit(0))).groupBy(
        "query").agg(F.min_by("token", F.struct("df", "token")).alias("token"))
    cand = rarest.join(postings, "token").select("query", "food_number")
    check = cand.join(qt, "query").join(postings, ["token", "food_number"])
    hits = check.groupBy("query", "food_number").agg(F.count("*").alias("hit"))
    return hits.join(n, "query").where(F.col("hit") == F.col("n_tokens")).select("query", "food_number")


def token_search(search_queries: DataFrame, postings: DataFrame, limit: int = STAGE_LIMIT) -> DataFrame:
    m = _token_matches(_texts(search_queries), postings)
    return _per_query(search_queries, _rank(m, limit), F.lit(limit))


def _alias_matches(texts: DataFrame, aliases: DataFrame, cap: int) -> DataFrame:
    return _like_matches(texts, aliases.select("food_number", "alias"), ["alias"], cap)


def alias_search(search_queries: DataFrame, aliases: DataFrame, limit: int = STAGE_LIMIT) -> DataFrame:
    m = _alias_matches(_texts(search_queries), aliases, limit)
    return _per_query(search_queries, _rank(m, limit), F.lit(limit))


def _stage_rows(search_queries: DataFrame, stages: list[tuple[str, Callable[[DataFrame], DataFrame]]],
                limit: Column, cap: int) -> DataFrame:
    """First stage with any match per query text; not_found rows otherwise.

    Each stage is a function of the texts that no earlier one has answered. Its matches
    are stored, so that the next stage starts from the texts that are left."""
    ensure_checkpoint_dir(search_queries.sparkSession)
    left, found = _texts(search_queries), []
    for name, matches in stages:
        found.append(_rank(matches(left), cap).withColumn("stage", F.lit(name)).checkpoint())
        left = left.join(found[-1].select("query"), "query", "left_anti")
    chosen = reduce(DataFrame.unionByName, found)
    q = search_queries.select("query_id", "query", limit.alias("_lim"))
    hit = q.join(chosen, "query").where(F.col("rank") <= F.col("_lim")).select(
        "query_id", "stage", F.col("rank").cast("int"), "food_number")
    miss = q.join(chosen, "query", "left_anti").select(
        "query_id", F.lit("not_found").alias("stage"), F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias("food_number"))
    return hit.unionByName(miss)


def fallback_search(search_queries: DataFrame, postings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Token search, else alias search, else not_found (first 5 per stage)."""
    stages = [("token", lambda texts: _token_matches(texts, postings)),
              ("alias", lambda texts: _alias_matches(texts, aliases, STAGE_LIMIT))]
    return _stage_rows(search_queries, stages, F.lit(STAGE_LIMIT), STAGE_LIMIT)


def _word_matches(texts: DataFrame, master: DataFrame, aliases: DataFrame, cap: int) -> DataFrame:
    """(query, food_number) where every white-space separated word of the query is
    contained in the food name or in one of its aliases (LIKE rules).

    Words with a literal character are matched through the n-gram index; a
    wildcard-only word with k ``_`` only asks for a name or alias at least k
    long, checked against each food's longest text."""
    words = texts.select("query", F.posexplode(F.filter(
        F.split(F.col("query"), WS + "+", -1), lambda w: F.length(w) > 0)).alias("wi", "word"))
    fw = fold_ascii(F.col("word"))
    words = words.withColumn("universal", F.size(grams.pattern_grams(fw)) == 0).withColumn(
        "k", F.length(F.replace(fw, F.lit("%"), F.lit(""))))
    per_query = words.groupBy("query").agg(
        F.count_if(~F.col("universal")).alias("n_lit"),
        F.max(F.when(F.col("universal"), F.col("k"))).alias("uni_k"))
    docs = (master.select("food_number", F.col("food_name").alias("text"))
            .unionByName(aliases.select("food_number", F.col("alias").alias("text"))))
    maxlen = docs.groupBy("food_number").agg(F.max(F.length("text")).alias("maxlen"))
    lit_words = words.where(~F.col("universal"))
    per_word = _like_matches(lit_words.select(F.col("word").alias("query")).distinct(), docs, ["text"], cap)
    hits = (lit_words.join(per_word.withColumnRenamed("query", "word"), "word")
            .groupBy("query", "food_number").agg(F.count_distinct("wi").alias("hit")))
    with_lit = (hits.join(per_query.where(F.col("n_lit") > 0), "query")
                .where(F.col("hit") == F.col("n_lit")).join(maxlen, "food_number")
                .where(F.col("uni_k").isNull() | (F.col("maxlen") >= F.col("uni_k")))
                .select("query", "food_number"))
    only_uni = per_query.where((F.col("n_lit") == 0) & F.col("uni_k").isNotNull()).select(
        "query", F.col("uni_k").alias("k"))
    return with_lit.unionByName(_universal_top(only_uni, maxlen, cap))


def hybrid_search(search_queries: DataFrame, master: DataFrame, postings: DataFrame,
                  aliases: DataFrame) -> DataFrame:
    """Four stages — name pattern, tokens, aliases, all words — first non-empty wins;
    first ``limit_param`` (default 20) foods of that stage."""
    cap = largest_limit(search_queries)
    stages = [
        ("like", lambda texts: _like_matches(texts, master, ["food_name", "base_name", "category"], cap)),
        ("token", lambda texts: _token_matches(texts, postings)),
        ("alias", lambda texts: _alias_matches(texts, aliases, cap)),
        ("words", lambda texts: _word_matches(texts, master, aliases, cap)),
    ]
    limit = F.coalesce(F.col("limit_param"), F.lit(DEFAULT_KEYWORD_LIMIT))
    return _stage_rows(search_queries, stages, limit, cap)


def unanswered_queries(search_queries: DataFrame, hybrid: DataFrame) -> DataFrame:
    """Distinct query texts no stage answers, how often asked, first query id."""
    missed = hybrid.where(F.col("stage") == "not_found").select("query_id")
    texts = search_queries.join(missed, "query_id", "left_semi").select("query").distinct()
    stats = search_queries.groupBy("query").agg(F.count("*").alias("asks"),
                                                F.min("query_id").alias("first_query_id"))
    return stats.join(texts, "query", "left_semi")
