"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

A line's normalized *form* is its lowercased words, ignoring punctuation and spacing. Two forms share an edge if their
word-level edit similarity is at least ``min_similarity``. Only the first line of each connected component is kept.

Candidates come from a prefix filter (Xiao, Wang and Lin, VLDB 2008). An edit changes only the few word n-grams around
it, so any selection of more n-grams than the allowed edits can change includes one that a similar form also has. All
forms select n-grams in the same order, by ascending corpus frequency, so two similar forms always select a common
one, which becomes a bucket key. Most forms select only n-grams unique to them and are never compared. N-grams that
occur in the same set of forms share one bucket.

Each bucket member is first compared with the bucket's leader, the member with the most frequent n-grams, which
connects a cluster of near-duplicates in linear time. Only members still outside the bucket's largest component are
then compared with the others. If there are many, as when dissimilar lines share a phrase, the members are re-bucketed
with the same prefix filter, on the words that pair them with the fewest forms from other components, and paired only
if a sketch of their remaining words allows enough overlap. No edge that could change a component is missed.
"""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from micspark.llm.rows import COMPACT_PARQUET_OPTIONS, NumberedTable, number_rows
from micspark.operators.components import connected_components
from micspark.operators.skew import (
    join_skewed,
    build_salt_plan_from_counts,
    salted_join,
    build_salt_plan,
)
from micspark.scratch import delete_materialized, materialize, release_shuffles

MIN_SIMILARITY = 0.8

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Java's regex engine matches explicitly listed characters much faster than ranges and Unicode categories.
_WORDS_AND_SPACES_PATTERN = rf"(?! )(?:[ {ascii_lowercase}]+|{_WORD_CHAR_PATTERN})++"
# Compare bucket members in chunks of this size to distribute large buckets across tasks.
_PART_MEMBERS = 2000
# Re-bucket by rare words when more than this many members lie outside a bucket's largest component.
# This reduces comparisons without changing the resulting components.
_LARGE_BUCKET_THRESHOLD = 30
# Up to this many allowed edits, the exact distance is cheaper to compute than an upper bound.
_SMALL_EDIT_THRESHOLD = 30
_NGRAM_WORDS = 4
_KEY_BITS = 40
_LONG_LINE_WORDS = 1000
# Columns that store a bitset sketch of keys, 64 bits per column.
_SKETCH_COLUMNS = [f"sketch{i}" for i in range(8)]
# Approximate cap on the n-grams sorted per task, to bound task memory at any corpus size.
_NGRAMS_PER_TASK = 1_000_000


def deduplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``original`` row as a struct, its deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and retained lines are unchanged. Lines without words are always kept. Null text
    stays null and has no lines, and a text with all its lines removed becomes empty. Repeated input rows are treated
    as later duplicates.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    numbered = number_rows(docs, id_column, text_column)
    forms = materialize(
        _distinct_normalized_lines(numbered), "forms", COMPACT_PARQUET_OPTIONS
    )
    release_shuffles(docs.sparkSession)

    clustered = forms.join(
        _cluster_similar_lines(forms, min_similarity).hint("shuffle_hash"), "node"
    )
    clustered = materialize(clustered.select("component", "first"), "grouped_forms")
    canonical = clustered.groupBy("component").agg(F.min("first").alias("first"))
    duplicates = clustered.join(canonical, "first", "left_anti").select(
        "first.row", col("first.line").alias("variant")
    )
    first_seen = (
        forms.select("first.*")
        .unionByName(duplicates, allowMissingColumns=True)
        .repartition("row")
    )
    retained = first_seen.groupBy("row").agg(
        array_except(collect_list("line"), collect_list("variant")).alias("kept")
    )
    retained = materialize(retained, "kept_lines")
    delete_materialized(forms, clustered)
    release_shuffles(docs.sparkSession)

    # Bind the split to a lambda variable. As a plain column, a downstream filter would inline it into the lambdas
    # and re-evaluate it for every line of a text.
    lines = transform(array(split("value", "\n")), _retained_lines)[0]
    n_removed = coalesce(col("lines.count") - array_size("lines.staying"), lit(0))
    return (
        numbered.table.join(retained.hint("shuffle_hash"), "row", "left")
        .withColumns(
            {"value": col("original")[text_column], "kept": coalesce("kept", array())}
        )
        .withColumn("lines", lines)
        .select(
            "original",
            when(n_removed > 0, array_join("lines.staying", "\n"))
            .otherwise(col("value"))
            .alias("text"),
            coalesce("lines.count", lit(0)).alias("n_lines"),
            n_removed.alias("n_removed"),
        )
    )


def _retained_lines(lines: Column) -> Column:
    """Return a struct of the total line ``count`` and ``staying``, the lines indexed by ``kept`` or without words."""
    other_indices = array_except(sequence(lit(0), array_size(lines) - 1), "kept")
    no_word_indices = F.filter(
        other_indices, lambda line: ~get(lines, line).rlike(_WORD_CHAR_PATTERN)
    )
    retained = transform(
        sort_array(concat("kept", no_word_indices)), lambda line: get(lines, line)
    )
    return struct(array_size(lines).alias("count"), retained.alias("staying"))


def _normalize_line(line: Column | str) -> Column:
    """Normalize a line to lowercase words separated by single spaces."""
    cleaned = concat_ws(
        " ", regexp_extract_all(lower(line), lit(_WORDS_AND_SPACES_PATTERN), 0)
    )
    return trim(
        when(cleaned.contains("  "), regexp_replace(cleaned, "  +", " ")).otherwise(
            cleaned
        )
    )


def _max_edits(words: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance allowed for the given word count."""
    return floor(words * (1 - min_similarity) + 1e-9).cast("int")


def _explode_lines_with_words(docs: NumberedTable) -> DataFrame:
    """Return ``row, line, content`` for each line that contains at least one word."""
    lines = docs.table.select(
        "row", posexplode(split("value", "\n")).alias("line", "content")
    )
    return lines.filter(col("content").rlike(_WORD_CHAR_PATTERN))


def _distinct_normalized_lines(docs: NumberedTable) -> DataFrame:
    """Return each distinct ``form`` with its ``first`` occurrence, ``size`` in words and a unique ``node`` id."""
    lines = _explode_lines_with_words(docs).select(
        "row", "line", _normalize_line("content").alias("form")
    )
    forms = lines.groupBy("form").agg(F.min(struct("row", "line")).alias("first"))
    word_count = octet_length("form") - octet_length(replace("form", lit(" "))) + 1
    return forms.withColumns(
        {"size": word_count, "node": monotonically_increasing_id()}
    )


def _max_ngram_size(min_similarity: float) -> int:
    """Return the largest n, up to ``_NGRAM_WORDS``, for which the allowed edits cannot change all of a form's n-grams."""
    return max(
        n
        for n in range(1, _NGRAM_WORDS + 1)
        if n == 1 or n * (1 - min_similarity) < 1 - 1e-6
    )


def _short_hash(*values: Column | str) -> Column:
    """Return a hash truncated to its high bytes, which compress best next to the low bytes of a following node id."""
    return xxhash64(*values).bitwiseAND(-1 << (64 - _KEY_BITS))


def _ngram_key(words: str, at: Column, min_similarity: float) -> Column:
    """Hash the n-gram centred on position ``at``."""
    width = _max_ngram_size(min_similarity)
    return _short_hash(
        *(get(words, at + (offset - width // 2)) for offset in range(width))
    )


def _ngram_keys(words: str, min_similarity: float) -> Column:
    """Return the hash keys of all n-grams in an array column of words."""
    return transform(words, lambda _, at: _ngram_key(words, at, min_similarity))


def _explode_ngrams(forms: DataFrame, min_similarity: float) -> DataFrame:
    """Return one ``key, node`` row per n-gram.

    Exploding positions before hashing uses code generation, which is several times faster than a lambda. Long forms
    still use the lambda, because with code generation disabled the whole word array is copied into each exploded row.
    """
    tokenized = forms.withColumn("words", split("form", " "))
    is_long = col("size") > _LONG_LINE_WORDS
    positions = tokenized.filter(~is_long).withColumn(
        "at", explode(sequence(lit(0), col("size") - 1))
    )
    short_line_ngrams = positions.select(
        _ngram_key("words", col("at"), min_similarity).alias("key"), "node"
    )
    return short_line_ngrams.union(
        tokenized.filter(is_long).select(
            explode(_ngram_keys("words", min_similarity)), "node"
        )
    )


def _cluster_similar_lines(forms: DataFrame, min_similarity: float) -> DataFrame:
    """Cluster similar forms, returning ``node, component`` for each form that shares a bucket with another."""
    members = _build_candidate_buckets(forms, min_similarity)
    encoded = _encode_words_as_chars(
        forms.join(members.select("node").distinct().hint("shuffle_hash"), "node")
    )

    components = connected_components(
        _verified(members.withColumnRenamed("leader", "other"), encoded, min_similarity)
    )
    components = materialize(
        _relabel_components(
            encoded.select("node", col("node").alias("component")), components
        ),
        "groups",
    )

    non_leaders = members.filter("count > 2 AND node != leader.node").drop(
        "leader", "count"
    )
    members = _with_largest_component(
        non_leaders.join(components.hint("shuffle_hash"), "node")
    )
    is_large_bucket = col("outsiders") > _LARGE_BUCKET_THRESHOLD
    if not members.filter(is_large_bucket).isEmpty():
        to_rebucket = encoded.join(
            members.filter(is_large_bucket)
            .select("node", "size", "component")
            .distinct(),
            "node",
        )
        rebucketed = _with_largest_component(
            _bucket_by_rare_words(to_rebucket, min_similarity)
        )
        members = (
            members.filter(~is_large_bucket)
            .unionByName(rebucketed, allowMissingColumns=True)
            .fillna(0, _SKETCH_COLUMNS)
        )
    outside_largest = _nest_as_other(members.filter("component != largest"))
    edges = join_skewed(members, outside_largest, ["key"], max_rows=_PART_MEMBERS)
    is_unique_cross_pair = expr(
        "component != other.component AND (component = largest OR node < other.node)"
    )
    edges = _verified(
        _filter_by_overlap_bound(edges.filter(is_unique_cross_pair)),
        encoded,
        min_similarity,
    )
    for side in ("a", "b"):
        edges = join_skewed(edges, components.toDF(side, f"{side}_group"), [side])
    return _relabel_components(
        components,
        connected_components(edges.select("a_group", "b_group").toDF("a", "b")),
    )


def _nest_as_other(members: DataFrame) -> DataFrame:
    return members.select("key", struct("*").alias("other"))


def _filter_by_overlap_bound(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose suffix lengths (``rest``) can still reach the overlap that both sides require.

    Similar forms always pass at their rarest common key. Each bit set in only one sketch implies an unshared key.
    """
    min_overlap = greatest("needed", "other.needed")
    sketch_columns = [name for name in _SKETCH_COLUMNS if name in pairs.columns]
    for side, other in (("", "other."), ("other.", "")):
        n_missing = sum(
            bit_count(col(side + name).bitwiseAND(bitwise_not(other + name)))
            for name in sketch_columns
        )
        pairs = pairs.filter(col(f"{side}rest") - n_missing >= min_overlap)
    return pairs


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's ``largest`` component and member ``count``.

    ``outsiders`` counts the members outside the largest component. ``holders`` is a hash of all nodes in the bucket.
    """
    members = materialize(members, "members")
    node_set_hash = bit_xor(xxhash64("node")).alias("holders")
    component_sizes = members.groupBy("key", "component").agg(
        count("*").alias("count"), node_set_hash
    )
    buckets = component_sizes.groupBy("key").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias("count"),
        bit_xor("holders").alias("holders"),
    )
    buckets = materialize(buckets, "buckets")
    salt_plan = build_salt_plan_from_counts(buckets, ["key"])
    enriched = materialize(
        salted_join(members, buckets.filter("outsiders > 0"), ["key"], salt_plan),
        "members",
    )
    delete_materialized(members, buckets)
    return enriched


def _bucket_by_rare_words(encoded: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket each form by its rarest words, selecting one more than its allowed edits can remove.

    Words are ranked by how many cross-component pairs they generate. Words unique to one component therefore rank
    first, however many near-duplicates contain them, and can be omitted. Each repeat of a word is a separate token,
    so a common passage does not inflate the frequency of the same words in the surrounding text. Words that occur in
    the same set of forms share one bucket. Each member carries a sketch of the keys in its suffix (``rest``).
    """
    tokens = encoded.withColumn(
        "letter", explode(regexp_extract_all("words", lit("."), 0))
    )
    occurrence = row_number().over(
        Window.partitionBy("node", "letter").orderBy("letter")
    )
    words = _with_largest_component(
        tokens.select(
            xxhash64("letter", occurrence).alias("key"), "node", "size", "component"
        )
    )
    pair_count = (col("outsiders") * col("count").cast("double")).alias("pairs")
    entries = words.groupBy(
        col("holders").alias("key"), "node", "size", "component", pair_count
    )
    min_overlap = col("size") - _max_edits(col("size"), min_similarity)
    entries = entries.agg(count("*").alias("copies")).withColumn("needed", min_overlap)

    sketch_idx = pmod(shiftright("key", 6), lit(len(_SKETCH_COLUMNS)))
    bit_mask = expr("shiftleft(1L, int(key & 63))")
    sketch_aggs = {
        name: bit_or(when(sketch_idx == i, bit_mask).otherwise(0))
        for i, name in enumerate(_SKETCH_COLUMNS)
    }
    prefix_keys = _select_prefix_keys(entries, col("pairs"), **sketch_aggs)
    return prefix_keys.select(
        "key", "node", "size", "needed", "rest", "component", *sketch_aggs
    )


def _select_prefix_keys(
    entries: DataFrame, frequency: Column, **suffix_aggs: Column
) -> DataFrame:
    """Select each node's prefix keys: those whose suffix length ``rest`` is at least the ``needed`` overlap.

    ``rest`` sums ``copies`` over the key and all more frequent keys. ``suffix_aggs`` are extra named aggregates over
    the same window.
    """
    suffix_window = (
        Window.partitionBy("node")
        .orderBy(frequency.desc(), "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_columns = {
        name: agg.over(suffix_window)
        for name, agg in ({"rest": F.sum("copies")} | suffix_aggs).items()
    }
    return entries.withColumns(suffix_columns).filter("rest >= needed")


def _relabel_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's ``component`` with the component it was merged into, if any."""
    joined = join_skewed(
        nodes, components.toDF("component", "merged"), ["component"], "left"
    )
    return joined.select("node", coalesce("merged", "component").alias("component"))


def _build_candidate_buckets(forms: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``key, node, size, needed, rest`` per member of a multi-form bucket, with its ``count`` and ``leader``."""
    spark = forms.sparkSession
    forms = forms.filter(_max_edits(col("size") + 1, min_similarity) > 0)
    total_words = forms.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_words // _NGRAMS_PER_TASK
    )
    ngrams = _explode_ngrams(forms, min_similarity).repartition(n_partitions, "key")
    shared_ngrams = materialize(
        _find_shared_ngrams(ngrams), "shared_grams", COMPACT_PARQUET_OPTIONS
    )
    release_shuffles(spark)

    bucket_window = Window.partitionBy("key")
    leader = F.max(struct("typical", "node", "size")).over(bucket_window)
    prefix_keys = _select_prefix_ngrams(shared_ngrams, forms, min_similarity)
    members = prefix_keys.withColumns(
        {"count": count("*").over(bucket_window), "leader": leader}
    ).filter("count > 1")
    members = materialize(members.drop("typical"), "members", COMPACT_PARQUET_OPTIONS)
    delete_materialized(shared_ngrams)
    release_shuffles(spark)
    return members


def _find_shared_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return ``key, node, count`` for n-grams that occur in more than one form.

    The output key is a fingerprint of the forms containing the n-gram, so near-duplicates share a few buckets
    instead of one per n-gram.
    """
    key_window = Window.partitionBy("key")
    repeated = ngrams.withColumn("count", count("*").over(key_window)).filter(
        "count > 1"
    )
    node_aggs = {
        "lowest": F.min("node"),
        "highest": F.max("node"),
        "checksum": bit_xor("node"),
    }
    shared_ngrams = repeated.withColumns(
        {name: agg.over(key_window) for name, agg in node_aggs.items()}
    )
    return shared_ngrams.filter("lowest < highest").select(
        _short_hash("count", *node_aggs).alias("key"), "node", "count"
    )


def _select_prefix_ngrams(
    shared_ngrams: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the shared n-grams in each form's prefix, with the form's mean log n-gram frequency as ``typical``.

    The prefix holds a form's rarest n-grams, one more than its allowed edits can change. An edit changes at most n
    n-grams. Pairing with a longer form allows more edits, but each inserted word changes one fewer n-gram, which more
    than compensates. N-grams unique to one form rank first and can be omitted.
    """
    size = col("size")
    shared_ngrams = shared_ngrams.repartition("node")
    min_overlap = size - _max_edits(
        size.cast("long") * _max_ngram_size(min_similarity), min_similarity
    )
    sizes = forms.select("node", "size", min_overlap.alias("needed")).hint(
        "shuffle_hash"
    )
    entries = (
        shared_ngrams.groupBy("node", "key", "count")
        .agg(count("*").alias("copies"))
        .join(sizes, "node")
    )
    node_window = Window.partitionBy("node")
    eligible = entries.withColumn("total", F.sum("copies").over(node_window)).filter(
        "total >= needed"
    )
    eligible = eligible.withColumn(
        "typical", F.sum(col("copies") * log("count")).over(node_window) / size
    )
    return _select_prefix_keys(eligible, col("count")).select(
        "key", "node", "size", "needed", "rest", "typical"
    )


def _verified(
    candidates: DataFrame, spelt: DataFrame, min_similarity: float
) -> DataFrame:
    """Verify ``node, other`` candidate pairs, returning the distinct ``a, b`` edges that meet ``min_similarity``."""
    length_filter = F.abs(col("size") - col("other.size")) <= _max_edits(
        greatest("size", "other.size"), min_similarity
    )
    candidates = candidates.filter(length_filter)
    pairs = candidates.select(
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    )
    pairs = materialize(pairs.filter(col("a") < col("b")).distinct(), "candidates")
    salt_plans = {side: build_salt_plan(pairs, [side]) for side in ("a", "b")}
    for side, salt_plan in salt_plans.items():
        pairs = salted_join(pairs, spelt.toDF(side, f"{side}_words"), [side], salt_plan)
    return materialize(_filter_by_edit_distance(pairs, min_similarity), "links")


def _filter_by_edit_distance(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``a, b`` for pairs whose ``a_words`` and ``b_words`` are within the allowed edit distance.

    Two linear-time bounds are checked first. A lower bound, from words missing in the other line, rejects most
    dissimilar pairs. An upper bound, from mismatches with the lines aligned at either end, accepts most long
    near-duplicates. The exact distance is computed only for the remaining pairs.
    """

    def count_mismatches(a: Column, b: Column) -> Column:
        token_arrays = [regexp_extract_all(words, lit("."), 0) for words in (a, b)]
        return F.size(
            array_remove(zip_with(*token_arrays, lambda x, y: x.eqNullSafe(y)), True)
        )

    a, b = col("a_words"), col("b_words")
    max_length = greatest(length(a), length(b))
    max_edits = _max_edits(max_length, min_similarity)
    lower_bound_ok = (
        length(a) - length(call_function("translate", a, b, lit("")))
        >= max_length - max_edits
    )
    upper_bound_ok = (count_mismatches(a, b) <= max_edits) | (
        count_mismatches(reverse(a), reverse(b)) <= max_edits
    )
    distance_ok = call_function("levenshtein", a, b, max_edits) >= 0
    return pairs.filter(
        lower_bound_ok
        & (((max_edits > _SMALL_EDIT_THRESHOLD) & upper_bound_ok) | distance_ok)
    ).select("a", "b")


def _encode_words_as_chars(forms: DataFrame) -> DataFrame:
    """Return ``node, words`` with each word hashed to one of 2**20 characters, so ``levenshtein`` counts word edits."""

    def hash_to_code_point(word: Column) -> Column:
        return lpad(F.hex(pmod(F.hash(word), lit(2**20)) + 0x10000), 8, "0")

    words = decode(
        unhex(array_join(transform(split("form", " "), hash_to_code_point), "")),
        "UTF-32",
    )
    encoded = materialize(forms.select("node", words.alias("words")), "spellings")
    release_shuffles(forms.sparkSession)
    return encoded
