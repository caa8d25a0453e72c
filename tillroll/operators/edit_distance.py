"""Finding all texts within two edits of each other without comparing all pairs.

Two such texts become equal once at most two characters are deleted from each, so every text is
keyed by the cores that such deletions leave. A popular first word or a shared boilerplate makes no
common core. Texts with a common core are close if their deletions, taken together, lie in at most
two gaps of it. They are grouped by those gaps, so texts that are not close never meet.

A long text has too many pairs of positions to try. But the first edit between two texts can be
taken to lie where their common prefix ends, and the last where their common suffix ends. So a
long text only tries the few positions at which it forks from some other long text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import prevent_broadcast, spread
from tillroll.storage.scratch import checkpoint

MAX_EDITS = 2
# One edit is allowed per this many characters of the longer text.
CHARACTERS_PER_EDIT = 5
# Up to this length a text tries all of its positions.
SHORT_TEXT = 32


def keep_close(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """The pairs whose `edit_distance`, which is added, is small for their length."""
    longer = F.greatest(F.length(left), F.length(right))
    # As a plain column, the costly distance would be worked out again for the filter.
    measured_once = F.explode(F.array(F.levenshtein(left, right, MAX_EDITS)))
    measured = pairs.withColumn("edit_distance", measured_once)
    return measured.filter(
        F.col("edit_distance").between(0, longer / CHARACTERS_PER_EDIT)
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """The text without its character at `position`, counted from 1; unchanged for position 0."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _find_branch_positions(texts: DataFrame, text: str) -> DataFrame:
    """Per `_text_id`, the `_forks`: where the text parts from another, read from either end."""
    length, read = F.col("_length"), F.col("_read")
    readings = (
        texts.select(text)
        .distinct()
        .select(
            F.md5(text).alias("_text_id"),
            F.length(text).alias("_length"),
            F.posexplode(F.array(text, F.reverse(text))).alias(
                "_backwards", "_reading"
            ),
        )
    )
    letters_and_end = F.array_append(F.split("_reading", ""), "")
    before = (
        Window.partitionBy("_text_id", "_backwards")
        .orderBy(read)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A running hash of what has been read keeps the work linear in the text's length.
    prefix = F.xxhash64(
        "_backwards", F.bit_xor(F.xxhash64(read, "_letter")).over(before)
    )
    steps = readings.select(
        "*", F.posexplode(letters_and_end).alias("_read", "_letter")
    ).select(
        "_text_id",
        length,
        prefix.alias("_prefix"),
        F.when(F.col("_letter") == "", -1).otherwise(F.ascii("_letter")).alias("_next"),
        F.when(F.col("_backwards") == 1, length - read)
        .otherwise(read + 1)
        .alias("_at"),
    )
    forks = steps.groupBy("_prefix").agg(
        (F.min("_next") < F.max("_next")).alias("_is_fork")
    )
    # The position after a fork covers two characters that were inserted side by side.
    return (
        steps.join(forks.filter("_is_fork"), "_prefix", "left_semi")
        .withColumn("_at", F.explode(F.array("_at", F.col("_at") + 1)))
        .filter(F.col("_at").between(1, length))
        .groupBy("_text_id")
        .agg(F.collect_set("_at").alias("_forks"))
    )


def _with_deletions(rows: DataFrame, text: str, deletions: int) -> DataFrame:
    """Repeat each row per choice of an `_earlier` and a `_later` position to delete; 0 is none.

    `spelling_key` is the hash of the core that is left.
    """
    length = F.length(text)
    forks = _find_branch_positions(rows.filter(length > SHORT_TEXT - MAX_EDITS), text)
    no_deletion = F.array(F.lit(0))
    positions = F.when(length <= SHORT_TEXT, F.sequence(F.lit(0), length)).otherwise(
        F.coalesce(F.concat(no_deletion, "_forks"), no_deletion)
    )

    def choices(deletion_no: int) -> Column:
        allowed = (length >= deletion_no * CHARACTERS_PER_EDIT) & F.lit(
            deletion_no <= deletions
        )
        return F.explode(F.when(allowed, F.col("_positions")).otherwise(no_deletion))

    later = F.col("_later")
    earlier = F.col("_earlier")
    return (
        rows.join(forks, F.md5(text) == F.col("_text_id"), "left")
        .transform(spread, *rows.columns)
        .withColumn("_positions", positions)
        .withColumn("_later", choices(1))
        .withColumn("_shortened", _delete_char_at(F.col(text), later))
        .withColumn("_earlier", choices(2))
        .filter((earlier < later) | (earlier == 0))
        .withColumn(
            "spelling_key", F.xxhash64(_delete_char_at(F.col("_shortened"), earlier))
        )
        .select(*rows.columns, earlier, later, "spelling_key")
    )


def with_blocking_keys(
    rows: DataFrame, text: str, deletions: int = MAX_EDITS
) -> DataFrame:
    """Repeat each row once per `spelling_key`; rows whose texts are close share at least one.

    With one deletion there are far fewer keys, which still catch one edit or two swapped letters.
    Keys are comparable only within one call. `rows` is read several times.
    """
    return (
        _with_deletions(rows, text, deletions)
        .select(*rows.columns, "spelling_key")
        .distinct()
    )


def _build_similarity_groups(texts: DataFrame, text: str) -> DataFrame:
    """Each `text` in `group`s whose hubs are close to all other members; no close pair is left out.

    A text is a hub for the gaps in which it has its own deletions. It also joins the groups for
    any part of them, whose hubs it differs from in no further gap.
    """
    # However many texts there are, the alphabet bounds how many can have the same core.
    same_core = Window.partitionBy("spelling_key")
    shared = (
        _with_deletions(texts.select(F.col(text).alias("text")), "text", MAX_EDITS)
        .withColumn(
            "_is_shared", F.min("text").over(same_core) < F.max("text").over(same_core)
        )
        .filter("_is_shared")
    )
    earlier = F.col("_earlier")
    later = F.col("_later")
    core = _delete_char_at(_delete_char_at(F.col("text"), later), earlier).alias("core")

    def member(*gaps: Column, is_hub: bool = False) -> Column:
        group = F.struct(core, F.array(*gaps).cast("array<int>").alias("gaps"))
        return F.struct(group.alias("group"), F.lit(is_hub).alias("is_hub"))

    two_deleted = [
        member(earlier, later - 1, is_hub=True),
        member(earlier),
        member(later - 1),
    ]
    # Texts with one deletion each are two edits apart wherever it lies, if they are long enough.
    allows_two = F.length("text") >= MAX_EDITS * CHARACTERS_PER_EDIT
    anywhere = F.when(allows_two, member(F.lit(0), is_hub=True))
    memberships = (
        F.when(earlier > 0, F.array(*two_deleted, member()))
        .when(later > 0, F.array(member(later, is_hub=True), anywhere, member()))
        .otherwise(F.array(member(is_hub=True)))
    )
    return checkpoint(shared.select("text", F.inline(memberships)).dropna().distinct())


def find_similar_pairs(texts: DataFrame, text: str) -> DataFrame:
    """Every close pair of distinct texts, once: `text_a` < `text_b`, and their `edit_distance`."""
    members = _build_similarity_groups(texts, text)
    hubs = members.filter("is_hub").select("group", F.col("text").alias("hub"))
    return (
        members.join(prevent_broadcast(hubs), "group")
        .filter(F.col("text") != F.col("hub"))
        .select(
            F.least("text", "hub").alias("text_a"),
            F.greatest("text", "hub").alias("text_b"),
        )
        .distinct()
        .transform(keep_close, "text_a", "text_b")
    )


def build_similarity_edges(texts: DataFrame, text: str) -> DataFrame:
    """Links from a `text` to a close `hub` that connect the same texts as all close pairs do.

    There is one link per member of a group, so a crowd of near copies makes no pairs.
    """
    members = _build_similarity_groups(texts, text)
    hubs = members.filter("is_hub").groupBy("group").agg(F.min("text").alias("hub"))
    return (
        members.join(prevent_broadcast(hubs), "group").select("text", "hub").distinct()
    )
