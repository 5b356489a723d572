"""Record linkage between two catalogues that share no ids.

Shows with identical fields within a catalogue are deduplicated into one *work* and compared once.
The blocking key (the ``clue`` column) is either a title or a person and a year. Any two works that
share a key are candidates, regardless of block size; a pair is pruned before full scoring only if
its sketches prove that it cannot reach ``MIN_SCORE``. The copies of each work are then matched one
to one, highest score first, until no pair has unmatched copies on both sides.

Hot keys, such as a prolific actor's year or a common title, are not cross joined. They are split
into finer keys, and any pair that can reach ``MIN_SCORE`` shares one of those, so no match is lost.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.joins import product_join, skew_join
from showloom.operators.ordered import with_group_row_numbers
from showloom.sources.scratch import materialize, materialize_with_count

# The (match reward, mismatch penalty) of each field. Missing values do not affect the score.
FIELD_WEIGHTS = {
    "title": (3, 3),
    "people": (3, 3),
    "year": (2, 2),
    "duration": (1, 0),
    "kind": (0, 1),
}
MIN_SCORE = 3

# Set fields can match partially. Scalar fields are compared for equality.
SET_FIELDS = ("title", "people")
SCALAR_FIELDS = tuple(name for name in FIELD_WEIGHTS if name not in SET_FIELDS)

SIDES = ("our", "their")

# A blocking key is hot if it would generate more than this many pairs per row in its block.
PAIRS_PER_HOLDER = 32

# Size, in 64-bit words, of the broadcast bitmap filter of blocking keys present on both sides.
FILTER_WORDS = 2**20

# Listings with a hot person key are bucketed by number of people, using these lower bounds.
CAST_CLASSES = (1, 2, 4, 8)

# Size, in 64-bit words, of those listings' title sketches. The title decides most of their score.
TITLE_WORDS = 3

# One in this many works is sampled to find the refined keys that must be spread across tasks.
WORKS_PER_COUNTED = 16

# Tolerance applied to bounds, so that rounding cannot prune a pair exactly at the threshold.
EPSILON = 1e-9


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only letters and digits; return null if none remain."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", ""), F.lit(""))


def _group_show_versions(
    titles: DataFrame, side: str, one_per_id: bool = False
) -> DataFrame:
    """Return each ``show_id`` with its normalized ``versions`` and their hash, the ``work`` id."""
    people = F.array_distinct(F.array_compact(F.transform("people", _normalize_text)))
    fields = F.struct(
        _normalize_text(F.col("title")).alias("title"),
        F.sort_array(people).alias("people"),
        F.col("release_year").cast("string").alias("year"),
        _normalize_text(F.col("duration")).alias("duration"),
        _normalize_text(F.col("show_type")).alias("kind"),
    )
    if one_per_id:
        shows = titles.select("show_id", F.array(fields).alias("versions"))
    else:
        shows = titles.groupBy("show_id").agg(
            F.sort_array(F.collect_set(fields)).alias("versions")
        )
    work_id = F.xxhash64(F.lit(side), F.to_json("versions"))
    return shows.withColumns({"side": F.lit(side), "work": work_id})


def _char_bigrams(title: Column | str) -> Column:
    return F.array_distinct(F.regexp_extract_all(title, F.lit("(?=(..?))")))


def _sketch_bit(element: Column | str) -> Column:
    """Return the bit that an element sets in a 64-bit set sketch."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(element))


def _build_listings(shows: DataFrame) -> DataFrame:
    """Return one row per work and version, with a count of ``copies`` and a field ``sketch``."""
    works = shows.groupBy("side", "work", "versions").agg(F.count("*").alias("copies"))
    versions = works.select("side", "work", "copies", F.inline("versions"))
    sketch = [
        F.when(F.isnotnull(name), F.hash(name)).alias(f"{name}_hash")
        for name in SCALAR_FIELDS
    ]
    for name, set_col in (("title", "letters"), ("people", "people")):
        bits = F.aggregate(
            set_col, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(_sketch_bit(x))
        )
        sketch += [F.size(set_col).alias(f"{name}_size"), bits.alias(f"{name}_bits0")]
    with_bigrams = versions.withColumn("letters", _char_bigrams("title"))
    listings = with_bigrams.select(*versions.columns, F.struct(*sketch).alias("sketch"))
    return materialize(listings, "listings", compact=True)


def _side_columns(column: str) -> list[Column]:
    return [F.col(f"{side}_{column}") for side in SIDES]


def _exact_match(column: str) -> Column:
    left, right = _side_columns(column)
    return (left == right).cast("int")


def _dice_coefficient(name: str, first: Column, second: Column) -> Column:
    """Return the Dice coefficient of a field's two sets, or null if either is null or empty."""
    left_size, right_size = _side_columns(f"{name}_size")
    numerator = 2 * F.size(F.array_intersect(first, second))
    return F.when(
        (left_size > 0) & (right_size > 0), numerator / (left_size + right_size)
    )


def _dice_upper_bound(name: str, words: int = 1) -> Column:
    """Return an upper bound on the Dice coefficient, computed from the sketches.

    Each bit that differs between two sketches implies an element that is in only one set.
    """
    n_left, n_right = _side_columns(f"{name}_size")
    word_pairs = (_side_columns(f"{name}_bits{word}") for word in range(words))
    hamming = sum(F.bit_count(left.bitwiseXOR(right)) for left, right in word_pairs)
    return F.when(
        (n_left > 0) & (n_right > 0), (n_left + n_right - hamming) / (n_left + n_right)
    )


def _match_score(**similarities: Column) -> Column:
    return sum(
        F.zeroifnull(similarities[name] * (reward + penalty) - penalty)
        for name, (reward, penalty) in FIELD_WEIGHTS.items()
        if name in similarities
    )


def _may_match(title: Column, people: Column) -> Column:
    """Check whether a pair of sketches reaches ``MIN_SCORE`` given these set similarities."""
    scalars = {name: _exact_match(f"{name}_hash") for name in SCALAR_FIELDS}
    return _match_score(title=title, people=people, **scalars) >= MIN_SCORE - EPSILON


def _select_side(rows: DataFrame, side: str) -> DataFrame:
    """Filter to one side, rename ``work`` to the side and prefix other columns except ``clue``."""
    side_rows = rows.filter(F.col("side") == side).drop("side")
    renames = {"work": side, "clue": "clue"}
    return side_rows.toDF(
        *(renames.get(column, f"{side}_{column}") for column in side_rows.columns)
    )


def _order_by_side(value: Column, other: Column) -> Column:
    """Pair a listing's value with its counterpart's, in the same order on both sides."""
    return F.when(F.col("side") == "our", F.array(value, other)).otherwise(
        F.array(other, value)
    )


def _build_blocking_keys(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listings keyed by title and keyed by (person, year), with the key in ``clue``."""
    credits = listings.dropna(subset="year").withColumn("person", F.explode("people"))
    return (
        listings.dropna(subset="title").withColumn("clue", F.xxhash64("title")),
        credits.withColumn("clue", F.xxhash64("person", "year")).drop("person"),
    )


def _find_shared_keys(keyed: DataFrame) -> DataFrame:
    """Return the blocking keys present on both sides, flagging hot keys with ``is_busy``."""
    left_count, right_count = (F.count_if(F.col("side") == side) for side in SIDES)
    counts = keyed.groupBy("clue").agg(
        left_count.alias("ours"), right_count.alias("theirs")
    )
    is_hot = f"ours * theirs > {PAIRS_PER_HOLDER} * (ours + theirs) AS is_busy"
    return counts.filter("ours > 0 AND theirs > 0").selectExpr("clue", is_hot)


def _prefilter_by_shared_keys(keyed: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Filter to rows with a shared key without shuffling them. A few false positives may remain."""
    word_index = F.pmod("clue", F.lit(FILTER_WORDS)).alias("word")
    bitmap = shared_keys.groupBy(word_index).agg(
        F.bit_or(_sketch_bit("clue")).alias("marks")
    )
    joined = keyed.select("*", word_index).join(F.broadcast(bitmap), "word")
    return joined.filter(F.col("marks").bitwiseAND(_sketch_bit("clue")) != 0).select(
        keyed.columns
    )


def _refine_title_keys(hot_rows: DataFrame) -> DataFrame:
    """Split hot title keys into finer blocking keys and return the sketches under those keys.

    If both listings have people, a match requires a shared person or the same year and duration.
    If either has no people, it requires the same year, unless either year is missing.
    """
    has_people = F.coalesce(F.size("people") > 0, F.lit(False))
    has_year = F.isnotnull("year")
    keys = [F.when(has_year & F.isnotnull("duration"), F.xxhash64("year", "duration"))]
    for other_has_people, other_has_year in product(
        map(F.lit, (False, True)), repeat=2
    ):
        presence = _order_by_side(
            F.array(has_people, has_year), F.array(other_has_people, other_has_year)
        )
        shared_year = F.when(has_year & other_has_year, F.col("year"))
        keys.append(
            F.when(~(has_people & other_has_people), F.xxhash64(presence, shared_year))
        )
    person_keys = F.coalesce(
        F.transform("people", lambda person: F.xxhash64(person)), F.array()
    )
    keyed = hot_rows.withColumn("key", F.explode(F.concat(F.array(*keys), person_keys)))
    refined_key = F.xxhash64("clue", "key").alias("clue")
    return keyed.dropna(subset="key").select("side", "work", "sketch.*", refined_key)


def _with_rarest_bigrams(hot_rows: DataFrame) -> DataFrame:
    """Return one row per listing with its hot keys, title bigrams and a wider title sketch.

    The keys are in ``clues``, and the bigrams are in ``letters``, sorted rarest first.
    """
    listing_cols = ["side", "work", "title", "sketch"]
    listings = hot_rows.groupBy(listing_cols).agg(F.collect_set("clue").alias("clues"))
    bigram = F.explode(F.coalesce(_char_bigrams("title"), F.array(F.lit(""))))
    exploded = materialize(listings, "holders").withColumn("letters", bigram)
    bigram_counts = materialize(
        deduplicate_with_counts(exploded.select("letters"), "uses"), "letter-uses"
    )
    word = F.pmod(F.xxhash64("letters"), F.lit(TITLE_WORDS))
    bits = (
        F.zeroifnull(F.bit_or(F.when(word == n, _sketch_bit("letters"))))
        for n in range(TITLE_WORDS)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "letters")))["letters"]
    ordered = (
        skew_join(exploded, bigram_counts, "letters")
        .withColumn("sketch", F.col("sketch").dropFields("title_bits0", "people_bits0"))
        .groupBy(*listing_cols, "clues")
        .agg(
            F.array_distinct(rarest_first).alias("letters"),
            *(value.alias(f"title_bits{n}") for n, value in enumerate(bits)),
        )
    )
    return materialize(
        ordered.select("*", "sketch.*").drop("sketch", "title"), "letters"
    )


def _refine_person_keys(hot_rows: DataFrame) -> DataFrame:
    """Return sketches under finer blocking keys, for pairs that share only hot person keys.

    Each combination of the other listing's cast size bucket and whether the durations match implies
    a minimum bigram similarity between the titles. Titles that reach it share one of their rarest
    bigrams (prefix filtering). Listings that can match without title similarity get extra keys.
    """
    listings = _with_rarest_bigrams(hot_rows).withColumn("busy", F.size("clues"))
    cases = (
        listings.withColumn("partner", F.explode(F.lit(list(CAST_CLASSES))))
        .withColumn("timed", F.explode(F.lit([False, True])))
        .filter("NOT timed OR duration_hash IS NOT NULL")
    )
    cast_size, n_hot, n_bigrams, same_duration = map(
        F.col, ("people_size", "busy", "title_size", "timed")
    )
    people_bound = 2 * n_hot / (cast_size + F.greatest("partner", n_hot))
    deficit = (
        MIN_SCORE
        - EPSILON
        - _match_score(
            people=people_bound, year=F.lit(1), duration=same_duration.cast("int")
        )
    )
    reward, penalty = FIELD_WEIGHTS["title"]
    min_dice = (deficit + penalty) / (reward + penalty)
    prefix_len = F.greatest(
        n_bigrams - F.ceil(n_bigrams * min_dice / (2 - min_dice)) + 1, F.lit(0)
    ).cast("int")
    has_title = F.coalesce(n_bigrams > 0, F.lit(False))
    extra_keys = [F.when(min_dice <= 0, "any title")] + [
        F.when(
            (deficit <= 0) & ~(has_title & (F.col("side") == side)),
            f"{side} title is missing",
        )
        for side in SIDES
    ]
    keys = F.concat(
        F.slice("letters", 1, F.when(has_title, prefix_len).otherwise(0)),
        F.array(*extra_keys),
    )
    bucket = F.greatest(
        *(F.when(cast_size >= min_size, min_size) for min_size in CAST_CLASSES)
    )
    case = [
        _order_by_side(bucket, F.col("partner")),
        same_duration,
        F.when(same_duration, F.col("duration_hash")),
    ]
    keyed = cases.withColumns({"case": F.xxhash64(*case), "key": F.explode(keys)})
    keyed = keyed.dropna(subset="key").withColumn("clue", F.explode("clues"))
    sketch_cols = listings.drop("clues", "letters").columns
    return keyed.select(*sketch_cols, F.xxhash64("clue", "case", "key").alias("clue"))


def _candidates(listings: DataFrame) -> DataFrame:
    """Return work pairs that share a blocking key, pruning some that cannot reach ``MIN_SCORE``."""

    def split_sides(sketches: DataFrame) -> list[DataFrame]:
        return [_select_side(sketches, side) for side in SIDES]

    def join_on_refined_keys(sketches: DataFrame) -> DataFrame:
        sample = sketches.filter(F.col("work") % WORKS_PER_COUNTED == 0)
        return product_join(split_sides(sketches), "clue", split_sides(sample))

    by_title, by_person = _build_blocking_keys(listings)
    keyed = union_all([by_title, by_person]).select("side", "work", "sketch.*", "clue")
    shared_keys = materialize(_find_shared_keys(keyed), "shared-clues")
    hot_keys, hot_count = materialize_with_count(
        shared_keys.filter("is_busy").select("clue"), "busy-clues"
    )
    may_match = _may_match(*map(_dice_upper_bound, SET_FIELDS))
    cold_rows = skew_join(
        _prefilter_by_shared_keys(keyed, shared_keys), hot_keys, "clue", "left_anti"
    )
    candidates = [skew_join(*split_sides(cold_rows), "clue").filter(may_match)]
    if hot_count:
        title_sketches = _refine_title_keys(
            skew_join(by_title, hot_keys, "clue", "left_semi")
        )
        candidates.append(join_on_refined_keys(title_sketches).filter(may_match))

        # Pairs that also share a non-hot person key are already found by the join on that key.
        person_sketches = _refine_person_keys(
            skew_join(by_person, hot_keys, "clue", "left_semi")
        )
        people_bound = (
            2 * F.least(*_side_columns("busy")) / sum(_side_columns("people_size"))
        )
        may_match = _may_match(_dice_upper_bound("title", TITLE_WORDS), people_bound)
        candidates.append(join_on_refined_keys(person_sketches).filter(may_match))
    return union_all(pairs.select(*SIDES) for pairs in candidates).distinct()


def _score_candidate_pairs(listings: DataFrame) -> DataFrame:
    """Return candidate pairs that reach ``MIN_SCORE``, with each work's unmatched copy count."""
    pairs = _candidates(listings)
    sizes = (f"sketch.{name}_size" for name in SET_FIELDS)
    fields = listings.select(
        "side", "work", *FIELD_WEIGHTS, *sizes, F.col("copies").alias("free")
    )
    for side in SIDES:
        pairs = skew_join(pairs, _select_side(fields, side), side)
    score = _match_score(
        title=_dice_coefficient("title", *map(_char_bigrams, _side_columns("title"))),
        people=_dice_coefficient("people", *_side_columns("people")),
        **{name: _exact_match(name) for name in SCALAR_FIELDS},
    )
    scored = pairs.withColumn("score", score).filter(F.col("score") >= MIN_SCORE)
    max_score = F.max("score").alias("score")
    return scored.groupBy("our", "their", "our_free", "their_free").agg(max_score)


def _run_matching_round(pairs: DataFrame) -> DataFrame:
    """Run one propose-and-accept round of greedy matching.

    Each ``our`` work proposes its unmatched copies to its best matches, which accept their best
    proposals. A pair is assigned ``taken`` copies, counting down from each side's ``top`` rank.
    """
    # Break ties by hash, since id order says nothing about match quality.
    best_first = [F.desc("score"), F.hash("our", "their"), "our", "their"]

    def remaining(side: str, used_col: str, frame_end: int = -1) -> Column:
        window = Window.partitionBy(side).orderBy(*best_first)
        total = F.sum(used_col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.greatest(F.col(f"{side}_free") - F.zeroifnull(total), F.lit(0))

    pairs = pairs.withColumn(
        "offered", F.least("their_free", remaining("our", "their_free"))
    )
    pairs = pairs.withColumn("taken", F.least("offered", remaining("their", "offered")))
    for side in ("their", "our"):
        unmatched = remaining(side, "taken", Window.unboundedFollowing)
        pairs = pairs.withColumns(
            {f"{side}_top": remaining(side, "taken"), f"{side}_free": unmatched}
        )
    return pairs


def _match_copies(pairs: DataFrame) -> DataFrame:
    """Match copies one to one and return the work and rank on both sides of each link.

    Every round resolves at least the highest-scoring pending pair.
    """
    is_pending = (F.col("our_free") > 0) & (F.col("their_free") > 0)
    matches, has_pending = [], True
    while has_pending:
        result, has_pending = materialize_with_count(
            _run_matching_round(pairs), "links", is_pending
        )
        matches.append(result.filter("taken > 0"))
        pairs = result.filter(is_pending).select(pairs.columns)
    links = union_all(matches).withColumn(
        "n", F.expr("explode(sequence(0, taken - 1))")
    )
    return links.selectExpr(
        "our", "their", "our_top - n AS our_rank", "their_top - n AS their_rank"
    )


def link_titles(
    titles: DataFrame, stored: DataFrame, one_per_id: bool = False
) -> DataFrame:
    """Link each ``show_id`` in ``titles`` to its ``matched_show_id`` in ``stored``, if it has one.

    Both inputs have ``show_id``, ``title``, ``show_type``, ``release_year``, ``duration`` and an
    array of ``people``. Rows with the same id are one show, and no id is linked twice. Exact
    duplicates are indistinguishable, so their pairing is arbitrary but deterministic.
    Set ``one_per_id`` only if ids are unique in ``titles``; it avoids a shuffle by id.
    """
    shows = _group_show_versions(titles, "our", one_per_id).unionByName(
        _group_show_versions(stored, "their")
    )
    shows = materialize(shows.filter(F.isnotnull("show_id")), "shows", compact=True)
    links = _match_copies(_score_candidate_pairs(_build_listings(shows)))

    # Salt the sort hash with the side, or equal ids would tend to get equal ranks.
    hashed = shows.select(
        "work", "show_id", F.xxhash64("side", "show_id").alias("draw")
    )
    ranked = with_group_row_numbers(hashed, ["work"], ["draw", "show_id"], "rank")
    ranked = materialize(ranked.select("work", "rank", "show_id"), "ranks")
    for side, id_col in (("our", "show_id"), ("their", "matched_show_id")):
        links = skew_join(
            links, ranked.toDF(side, f"{side}_rank", id_col), [side, f"{side}_rank"]
        )
    return links.select("show_id", "matched_show_id")
