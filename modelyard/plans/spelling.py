"""Spelling correction using a word frequency dictionary built from a corpus.

A cross join of words and dictionary entries is too expensive. However, two words within two edits
become equal after deleting at most two letters from each, so an equi-join on these deletion
variants finds every candidate (Bocek et al., 2007). Long words have too many variants, so long
entries are instead matched on a segment that the edits must have left unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.plans.posts import SPLIT_POSTS_SQL, post_words
from modelyard.sources.schemas import POSTS, REVIEWS, WORD_LISTS
from modelyard.storage import ensure_checkpoint_dir

# Dictionary entries longer than this are matched by segment.
LONG_WORD_THRESHOLD = 40
# An edit affects at most two segments, so two edits leave at least one of five unchanged.
NUM_WORD_SEGMENTS = 5


def build_frequency_dictionary(corpus: DataFrame) -> DataFrame:
    """Count words in ``text``, keeping those of two or more letters a-z seen at least twice."""
    return (
        corpus.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
        .filter((F.col("word_count") >= 2) & F.col("word").rlike(r"\A[a-z]{2,}\z"))
    )


def generate_deletion_variants(words: DataFrame) -> DataFrame:
    """Return one row per variant of ``word`` with up to two letters deleted, hashed as ``key``."""
    stem = F.col("stem")
    first = F.col("first")
    second = F.col("second")
    # Position 0 means no deletion. Delete the later letter first so the earlier index stays valid.
    first_pass = F.when(second > 0, F.overlay("word", F.lit(""), second, 1)).otherwise(
        F.col("word")
    )
    second_pass = F.when(first > 0, F.overlay(stem, F.lit(""), first, 1)).otherwise(
        stem
    )
    return (
        words.withColumn("second", F.explode(F.sequence(F.lit(0), F.length("word"))))
        .withColumn("stem", first_pass)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.greatest(second - 1, F.lit(0))))
        )
        .select(*words.columns, F.xxhash64(second_pass).alias("key"))
        # Repeated letters produce duplicate keys. Deduplication and the join share one shuffle.
        .repartition("key")
        .distinct()
    )


def join_on_shared_segments(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each ``word`` to the entries that share a segment with it, as ``suggestion``.

    Two edits change a word's length and a segment's offset by at most two, so the number of join
    keys per word is bounded regardless of its length. Only the word's hash is shuffled with them.
    """

    def generate_segment_keys(df: DataFrame, max_offset: int) -> DataFrame:
        offsets = F.sequence(F.lit(-max_offset), F.lit(max_offset))

        def build_keys(length: Column) -> Column:
            def hash_segment(index: Column) -> Column:
                start, end = (
                    (length * bound / NUM_WORD_SEGMENTS).cast("int")
                    for bound in (index, index + 1)
                )
                return F.transform(
                    offsets,
                    lambda offset: F.xxhash64(
                        length,
                        index,
                        F.substring("word", start + offset + 1, end - start),
                    ),
                )

            return F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.lit(NUM_WORD_SEGMENTS - 1)), hash_segment
                )
            )

        keys = F.flatten(
            F.transform(offsets, lambda delta: build_keys(F.length("word") + delta))
        )
        return df.select("id", F.explode(F.array_distinct(keys)).alias("key"))

    words, entries = (
        df.withColumn("id", F.xxhash64("word")) for df in (words, entries)
    )
    return (
        generate_segment_keys(words, max_offset=2)
        .join(
            generate_segment_keys(entries, max_offset=0).withColumnRenamed(
                "id", "entry_id"
            ),
            "key",
        )
        .select("id", "entry_id")
        .distinct()
        .join(words, "id")
        .join(
            entries.withColumnsRenamed({"id": "entry_id", "word": "suggestion"}),
            "entry_id",
        )
        .drop("id", "entry_id")
    )


def filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Keep ``word``/``suggestion`` pairs one or two edits apart, adding ``edits`` and ``cost``.

    ``edits`` is the Damerau-Levenshtein distance. ``cost`` counts 1 per deletion or insertion, so a
    substitution or an adjacent transposition costs 2.

    After trimming the common prefix and suffix, the words differ in their first and last letters.
    Either a single edit covers the whole remainder, or there must be one edit at each end.
    """
    a, b = F.col("a"), F.col("b")
    matches = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    # Strip the common prefix and reverse, twice, to trim both ends. Use explode because a
    # generator, unlike a projection, is not inlined into every downstream reference.
    trimmed = pairs.withColumns({"a": F.col("word"), "b": F.col("suggestion")})
    for _ in range(2):
        trimmed = trimmed.withColumn(
            "rest", F.explode(F.array(F.array_position(matches, False)))
        )
        trimmed = trimmed.withColumns(
            {name: F.reverse(F.substr(name, "rest")) for name in ("a", "b")}
        )

    def count_inner_edits(start: int, end: int) -> Column:
        """Return the Levenshtein distance after trimming both words, or -1 if it exceeds 2."""
        substrings = [
            F.substring(word, start + 1, F.length(word) - start - end)
            for word in (a, b)
        ]
        return F.levenshtein(*substrings, threshold=2)

    prefix_swapped = F.substring(a, 1, 2) == F.reverse(F.substring(b, 1, 2))
    suffix_swapped = F.substring(a, -2, 2) == F.reverse(F.substring(b, -2, 2))
    ends_swapped = b.endswith(F.substring(a, 1, 1)) & a.endswith(F.substring(b, 1, 1))
    max_len = F.greatest(F.length(a), F.length(b))
    len_diff = F.abs(F.length(a) - F.length(b))
    within_two_edits = (
        (count_inner_edits(0, 0) > 0)
        | (prefix_swapped & count_inner_edits(2, 0).isin(0, 1))
        | (suffix_swapped & count_inner_edits(0, 2).isin(0, 1))
        | (
            prefix_swapped
            & suffix_swapped
            & (max_len >= 4)
            & (len_diff == 0)
            & (count_inner_edits(2, 2) == 0)
        )
        # A transposition with an insertion or deletion between the two letters, e.g. "ca" to "abc".
        | (ends_swapped & (max_len == 3) & (len_diff == 1))
    )
    edits = F.when((max_len == 1) | ((max_len == 2) & prefix_swapped), 1).otherwise(2)

    # Equal-length words cost 2 if a deletion at one end and an insertion at the other is enough.
    is_shifted = b.startswith(F.substr(a, F.lit(2))) | a.startswith(
        F.substr(b, F.lit(2))
    )
    cost = (
        F.when(len_diff == 1, 2 * edits - 1)
        .when((len_diff == 2) | is_shifted, 2)
        .otherwise(4)
    )
    return trimmed.filter(within_two_edits).select(
        *pairs.columns, edits.alias("edits"), cost.alias("cost")
    )


def add_weighted_edit_distance(
    pairs: DataFrame, insert_cost: float, delete_cost: float, replace_cost: float
) -> DataFrame:
    """Add the weighted edit distance as ``price`` to pairs from ``filter_by_edit_distance``.

    Allows insertions, deletions and substitutions, but not transpositions. The length difference is
    a fixed cost. Beyond that, every insertion is paired with a deletion, and for words within two
    edits, two such indel pairs leave nothing to substitute. The optimum therefore uses zero, one or
    two indel pairs for any weights, so no dynamic programming matrix is needed.
    """
    if min(insert_cost, delete_cost, replace_cost) < 0:
        raise ValueError("The price of an edit cannot be negative.")
    indel_cost = F.lit(insert_cost + delete_cost)
    len_diff = F.length("suggestion") - F.length("word")
    length_cost = F.when(len_diff > 0, len_diff * insert_cost).otherwise(
        -len_diff * delete_cost
    )

    distance = F.levenshtein("word", "suggestion", 4)
    mismatch_mask = F.zip_with(
        F.split("word", ""), F.split("suggestion", ""), lambda a, b: a != b
    )
    mismatches = F.size(F.array_remove(mismatch_mask, False))
    # Only two separate transpositions (Levenshtein 4) leave two mismatches after one indel pair.
    mismatches_left = F.when(F.col("cost") == 2, 0).when(distance < 4, 1).otherwise(2)
    equal_length_cost = F.least(
        mismatches * replace_cost,
        indel_cost + mismatches_left * replace_cost,
        2 * indel_cost,
    )
    unequal_length_cost = F.least(
        (distance - F.abs(len_diff)) * replace_cost, indel_cost
    )
    mismatch_cost = F.when(len_diff == 0, equal_length_cost).otherwise(
        unequal_length_cost
    )
    return pairs.withColumn("price", length_cost + mismatch_cost)


def find_candidate_corrections(
    unknown_words: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Pair each distinct unknown ``word`` with every entry within two edits, as ``suggestion``."""
    length = F.length("word")
    entry_variants = generate_deletion_variants(
        dictionary.filter(length <= LONG_WORD_THRESHOLD)
    )
    # Words sharing a key add at most two letters to it, so the alphabet size bounds join fan-out.
    pairs = (
        generate_deletion_variants(
            unknown_words.filter(length <= LONG_WORD_THRESHOLD + 2)
        )
        .join(
            entry_variants.withColumnRenamed("word", "suggestion").hint("merge"), "key"
        )
        .drop("key")
    )
    long_words = unknown_words.filter(length > LONG_WORD_THRESHOLD - 2)
    if not long_words.isEmpty():
        long_entries = dictionary.filter(length > LONG_WORD_THRESHOLD)
        pairs = pairs.unionByName(join_on_shared_segments(long_words, long_entries))
    # A transposition is two Levenshtein edits, so a threshold of 4 is a safe, cheap prefilter.
    return filter_by_edit_distance(
        pairs.filter(F.levenshtein("word", "suggestion", 4) > 0).distinct()
    )


def suggest_spellings(
    corpus: DataFrame, words: DataFrame, runners_up: int = 5
) -> DataFrame:
    """Rank corrections for each distinct a-z ``word``, using a dictionary of the corpus ``text``.

    A dictionary word returns only itself. Any other word gets all entries one edit away and the
    ``runners_up`` most frequent within two edits, ordered by cost and then by descending frequency.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    dictionary = build_frequency_dictionary(corpus).checkpoint()
    input_words = (
        words.select("word").filter(F.col("word").rlike(r"\A[a-z]+\z")).distinct()
    )
    input_words = input_words.join(dictionary, "word", "left").checkpoint()
    unknown_words = input_words.filter(F.col("word_count").isNull()).select("word")

    word_window = Window.partitionBy("word")
    frequency_rank = F.row_number().over(
        word_window.orderBy(F.desc("word_count"), "suggestion")
    )
    cost_rank = F.row_number().over(
        word_window.orderBy("cost", F.desc("word_count"), "suggestion")
    )
    corrections = (
        find_candidate_corrections(unknown_words, dictionary)
        .withColumn("frequency_place", frequency_rank)
        .filter((F.col("edits") == 1) | (F.col("frequency_place") <= runners_up))
        .select(
            "word",
            "suggestion",
            "edits",
            "cost",
            "word_count",
            cost_rank.alias("place"),
        )
    )
    known_words = input_words.filter(F.col("word_count").isNotNull()).withColumns(
        {
            "suggestion": F.col("word"),
            "edits": F.lit(0),
            "cost": F.lit(0),
            "place": F.lit(1),
        }
    )
    return corrections.unionByName(known_words)


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank corrections for every word used in the posts, with the reviews as the corpus."""
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    raw_posts = spark.read.schema(POSTS).parquet(f"{data_dir}/posts.parquet")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")
    corpus = reviews.select(F.col("review").alias("text"))
    return suggest_spellings(corpus, post_words(raw_posts, word_lists))


def word_pair_edit_costs(
    spark: SparkSession,
    data_dir: str,
    insert_cost: float = 2,
    delete_cost: float = 3,
    replace_cost: float = 4,
) -> DataFrame:
    """Compute edit costs from each unknown word in the posts to every entry within two edits.

    ``default_cost`` counts 1 per insertion or deletion and 2 per substitution, and ``chosen_cost``
    uses the caller's weights. The weights do not affect which pairs are returned.
    """
    ensure_checkpoint_dir(spark)
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    raw_posts = spark.read.schema(POSTS).parquet(f"{data_dir}/posts.parquet")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")

    dictionary = build_frequency_dictionary(
        reviews.select(F.col("review").alias("text"))
    )
    dictionary = dictionary.select("word").checkpoint()
    unknown_words = (
        post_words(raw_posts, word_lists)
        .select("word")
        .filter(F.col("word").rlike(r"\A[a-z]+\z"))
        .distinct()
        .join(dictionary, "word", "left_anti")
        .checkpoint()
    )
    pairs = find_candidate_corrections(unknown_words, dictionary)
    return add_weighted_edit_distance(
        pairs, insert_cost, delete_cost, replace_cost
    ).select(
        "word",
        F.col("suggestion").alias("candidate"),
        "edits",
        F.col("cost").alias("default_cost"),
        F.col("price").alias("chosen_cost"),
    )


def post_autocorrect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each word in the posts with its top suggestion, computed once per distinct word."""
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    raw_posts = spark.read.schema(POSTS).parquet(f"{data_dir}/posts.parquet")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")

    words = post_words(raw_posts, word_lists).drop("clean_text")
    suggestions = suggest_spellings(
        reviews.select(F.col("review").alias("text")), words
    )
    top_suggestions = suggestions.filter(F.col("place") == 1).select(
        "word", "suggestion"
    )

    word = F.col("word")
    suggestion = F.col("suggestion")
    corrected = F.struct("position", F.coalesce(suggestion, word).alias("word"))
    sorted_tokens = F.sort_array(F.collect_list(F.when(word.isNotNull(), corrected)))
    is_unresolved = suggestion.isNull() & word.rlike(r"\A[a-z]+\z")
    return (
        join_lookup(words, top_suggestions, ["word"])
        .groupBy("post_id")
        .agg(
            F.array_join(sorted_tokens["word"], " ").alias("corrected"),
            F.count_if(suggestion != word).cast("int").alias("changed"),
            F.count_if(is_unresolved).cast("int").alias("unresolved"),
        )
    )


# DuckDB reference queries; the tests compare the jobs' output against them.

SPELLING_SUGGESTIONS_SQL = rf"""
WITH dictionary AS (
    SELECT piece AS suggestion, count(*) AS word_count
    FROM (SELECT unnest(regexp_split_to_array(lower(replace(review, 'İ', '?')), '[\s\v]+'))
                     AS piece
          FROM reviews)
    WHERE regexp_full_match(piece, '[a-z][a-z]+') GROUP BY piece HAVING count(*) >= 2
), inputs AS (
    SELECT DISTINCT word FROM (SELECT unnest(words) AS word FROM ({SPLIT_POSTS_SQL}))
    WHERE regexp_full_match(word, '[a-z]+')
), chosen AS (
    SELECT word, suggestion, word_count, damerau_levenshtein(word, suggestion)::INT AS edits
    FROM (SELECT word, length(word) + unnest([-2, -1, 0, 1, 2]) AS letters
          FROM inputs WHERE word NOT IN (SELECT suggestion FROM dictionary))
    JOIN dictionary ON length(suggestion) = letters
    WHERE edits <= 2
    QUALIFY edits = 1 OR row_number() OVER (
        PARTITION BY word ORDER BY word_count DESC, suggestion) <= 5
), subsequences AS (
    SELECT *, array_to_string(list_filter(string_split(word, ''),
                                          lambda letter, i: i NOT IN (x, y)), '%') AS pattern,
           length(word) - len(list_distinct([0, x, y])) + 1 AS kept
    FROM (SELECT *, unnest(range(x + 1)) AS y
          FROM (SELECT *, unnest(range(length(word) + 1)) AS x FROM chosen))
), costed AS (
    SELECT word, suggestion, edits, min(length(word) + length(suggestion) - 2 * kept)::INT AS cost,
           word_count
    FROM subsequences WHERE suggestion LIKE concat('%', pattern, '%') GROUP BY ALL
    UNION ALL
    SELECT word, word, 0, 0, word_count FROM inputs JOIN dictionary ON word = suggestion
)
SELECT *, (row_number() OVER (PARTITION BY word ORDER BY cost, word_count DESC, suggestion))::INT
              AS place
FROM costed
"""

POST_AUTOCORRECT_SQL = f"""
WITH texts AS ({SPLIT_POSTS_SQL}),
tokens AS (SELECT id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM texts),
best AS (SELECT word, suggestion FROM ({SPELLING_SUGGESTIONS_SQL}) WHERE place = 1)
SELECT id AS post_id,
       coalesce(string_agg(coalesce(suggestion, word), ' ' ORDER BY word_no), '') AS corrected,
       (count(*) FILTER (suggestion <> word))::INT AS changed,
       (count(*) FILTER (suggestion IS NULL AND regexp_full_match(word, '[a-z]+')))::INT
           AS unresolved
FROM texts LEFT JOIN tokens USING (id) LEFT JOIN best USING (word) GROUP BY id
"""
