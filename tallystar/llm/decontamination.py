"""Finding benchmark passages in documents by winnowing (Schleimer et al., SIGMOD 2003).

Every run of consecutive k-grams is represented by the one with the least hash. A document that
holds a benchmark window selects the same k-gram there as the benchmark does, so joining the two
sets of fingerprints misses nothing. Each hit is extended to the windows around it, which are
compared word for word. All of it is built-in SQL functions.

Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.joins import hint_shuffle_hash
from tallystar.llm.staging import write_staging_table, working_space
from tallystar.llm.texts import row_key, text_or_empty
from tallystar.operators.skew import salted_join

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MAX_GRAM_SIZE = 5
# A k-gram's hash and position share one number, so that `least` picks the leftmost minimum.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints that any shared span of `guarantee` words has in common."""

    guarantee: int

    @classmethod
    def for_windows(cls, length: int, full_length: int) -> "Winnowing":
        """Short items share schemes by powers of two, since each scheme costs a pass."""
        return cls(length if length == full_length else 1 << length.bit_length() - 1)

    @property
    def gram(self) -> int:
        return min(self.guarantee // 2 + 1, _MAX_GRAM_SIZE)

    @property
    def run(self) -> int:
        return self.guarantee - self.gram + 1


def find_benchmark_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Each occurrence of a benchmark window: the row's `key`, `start`, `length` and `item_id`.

    A window is `window_words` consecutive words of an item; a shorter item is one window, and one
    without words has none. A benchmark whose windows take more than `broadcast_bytes` is joined
    by a salted shuffle instead of a broadcast, with the same result.
    """
    with working_space(documents.sparkSession) as keep:
        items = benchmark.select("item_id", _tokenize_words().alias("words"))
        windows = write_staging_table(_build_item_windows(items, window_words))
        lengths, size = windows.agg(
            F.collect_set("length"),
            F.sum(F.octet_length("window") + _ROW_OVERHEAD_BYTES),
        ).first()
        schemes = {
            n: Winnowing.for_windows(n, window_words) for n in lengths or [window_words]
        }

        def join(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
            if (size or 0) <= broadcast_bytes:
                return rows.join(F.broadcast(table), on)
            return salted_join(rows, table, on, "key")

        texts = documents.select(row_key().alias("key"), "text")
        fingerprints = _select_fingerprints(
            texts.select("key", _tokenize_words().alias("words")), schemes
        )
        hits = (
            join(fingerprints, _window_fingerprints(windows, schemes), "fingerprint")
            .groupBy("key")
            .agg(F.collect_set("position").alias("positions"))
        )
        suspects = texts.join(hint_shuffle_hash(hits), "key").withColumn(
            "words", _tokenize_words()
        )
        return keep(
            join(_expand_hits_to_windows(suspects, schemes), windows, "window").drop(
                "window"
            )
        )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Each row's `doc_id`, `n_words`, the sorted positions `hit_words`, and sorted `item_ids`.

    A word is hit if it lies in any occurrence of a window. Null texts have no words, on both
    sides. An item with a null id hits words but is not listed. Every input row gives one row, also
    with a null or repeated id. Other columns are ignored.
    """
    covered = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    found = (
        find_benchmark_windows(documents, benchmark, **options)
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(covered))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    return (
        documents.select(row_key().alias("key"), n_words.alias("n_words"))
        .join(found, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("hit_words", "item_ids")
            ],
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The rows that hold no benchmark window, with all their columns."""
    found = (
        find_benchmark_windows(documents, benchmark, **options).select("key").distinct()
    )
    return documents.join(
        hint_shuffle_hash(found), row_key() == found["key"], "left_anti"
    )


def _tokenize_words() -> Column:
    lower_case = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower_case, F.lit(_WORD_PATTERN), 0)


def _starts(array: str, size: int | Column) -> Column:
    """The positions at which `size` consecutive elements begin."""
    last = F.size(array) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array())


def _array_elements(array: str, start: Column, size: int) -> list[Column]:
    """Inside a lambda, `slice` would copy the whole array for each position."""
    return [F.get(array, start + shift if shift else start) for shift in range(size)]


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    length = F.least(F.size("words"), F.lit(window_words))
    window = F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
    return (
        items.withColumn("length", length)
        .withColumn(
            "start", F.explode(_starts("words", F.greatest("length", F.lit(1))))
        )
        .select("item_id", "length", window.alias("window"))
        .distinct()
    )


def _window_fingerprints(
    windows: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """The fingerprints of each window under the scheme for its length."""
    words = windows.select(
        F.col("length").alias("key"), F.split("window", " ").alias("words")
    )
    pairs = [
        F.lit(n)
        for length, scheme in schemes.items()
        for n in (length, scheme.guarantee)
    ]
    is_own_scheme = F.col("guarantee") == F.create_map(*pairs)[F.col("key")]
    return (
        _select_fingerprints(words, schemes)
        .filter(is_own_scheme)
        .select("fingerprint")
        .distinct()
    )


def _select_fingerprints(rows: DataFrame, schemes: dict[int, Winnowing]) -> DataFrame:
    """The `fingerprint` and `position` of the k-grams that each scheme selects from `words`."""

    def grams(scheme: Winnowing) -> Column:
        def placed_hash(start: Column) -> Column:
            gram_hash = F.xxhash64(*_array_elements("hashes", start, scheme.gram))
            return gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

        return F.transform(_starts("hashes", scheme.gram), placed_hash)

    def selection(name: str, scheme: Winnowing) -> Column:
        minima = F.col(name)
        if scheme.run > 1:
            starts = _starts(name, scheme.run)
            minima = F.transform(
                starts, lambda at: F.least(*_array_elements(name, at, scheme.run))
            )
        return F.struct(
            F.lit(scheme.guarantee).alias("guarantee"),
            F.array_distinct(minima).alias("selected"),
        )

    named = {f"grams_{scheme.guarantee}": scheme for scheme in schemes.values()}
    return (
        rows.select(
            "key", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
        )
        .select("key", *[grams(scheme).alias(name) for name, scheme in named.items()])
        .select(
            "key", F.inline(F.array(*[selection(*entry) for entry in named.items()]))
        )
        .select("key", "guarantee", F.explode("selected").alias("gram"))
        .select(
            "key",
            "guarantee",
            F.shiftright("gram", _POSITION_BITS).alias("fingerprint"),
            F.col("gram").bitwiseAND(_POSITION_MASK).cast("int").alias("position"),
        )
    )


def _expand_hits_to_windows(
    suspects: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """The text of each `window` that could have selected one of a document's hit `positions`."""

    def windows(length: int, scheme: Winnowing) -> Column:
        around = F.transform(
            "positions", lambda hit: F.sequence(hit - scheme.run + 1, hit)
        )
        return F.transform(
            F.array_intersect(F.flatten(around), _starts("words", length)),
            lambda start: F.struct(
                start.alias("start"),
                F.concat_ws(" ", *_array_elements("words", start, length)).alias(
                    "window"
                ),
            ),
        )

    return suspects.select(
        "key", F.inline(F.concat(*[windows(*s) for s in schemes.items()]))
    )
