"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Each word k-gram gets a rolling hash. The minimum of each window of consecutive hashes is kept with
its position, taking the rightmost on ties. Two texts that share a run of `window + k - 1` words are
guaranteed to share a selected hash within it, while runs shorter than `k` words produce no match.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import ColumnLike, as_column, alias_columns
from changeledger.llm.tables import evaluate_once, sanitize_text
from changeledger.operators.joins import lookup_join
from changeledger.runtime import materialize

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Appending to an array copies it, so rolling hashes are computed in chunks of this many k-grams.
_STRIP = 24


@dataclass(frozen=True)
class Winnowing:
    """Column expressions for fingerprinting, insensitive to case and whitespace type."""

    k: int = 5
    window: int = 8

    @property
    def guaranteed_words(self) -> int:
        """The minimum length of a shared run of words that is guaranteed to be detected."""
        return self.window + self.k - 1

    def marks(self, text: ColumnLike) -> Column:
        """Return the fingerprint: an array of (`position`, `hash`) ordered by 0-based word offset.

        Text shorter than one window yields a single entry, even with fewer than `k` words. Null
        text or text with no words yields an empty array.
        """
        words = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0
        )
        hashes = evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), self.rolled
        )
        return evaluate_once(hashes, self.selected)

    def rolled(self, word_hashes: Column) -> Column:
        """Return the cyclic polynomial rolling hash of each k-gram of `word_hashes`.

        Each step rotates the previous hash, removes the outgoing word and adds the incoming one.
        """
        last_start = F.greatest(F.size(word_hashes) - self.k, F.lit(0))

        def append_next_hash(hashes: Column, pos: Column) -> Column:
            outgoing = _rotate_left(word_hashes[pos - 1], self.k)
            incoming = word_hashes[pos + (self.k - 1)]
            next_hash = (
                _rotate_left(F.element_at(hashes, -1), 1)
                .bitwiseXOR(outgoing)
                .bitwiseXOR(incoming)
            )
            return F.concat(hashes, F.array(next_hash))

        def hash_chunk(start: Column) -> Column:
            kgram = (
                F.coalesce(F.get(word_hashes, start + i), F.lit(0))
                for i in range(self.k)
            )
            terms = (
                _rotate_left(word_hash, self.k - 1 - i)
                for i, word_hash in enumerate(kgram)
            )
            initial = F.array(reduce(lambda acc, term: acc.bitwiseXOR(term), terms))
            positions = F.slice(
                F.sequence(start, F.least(start + (_STRIP - 1), last_start)), 2, _STRIP
            )
            return F.aggregate(positions, initial.cast("array<long>"), append_next_hash)

        chunks = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_STRIP)), hash_chunk
        )
        return F.when(F.size(word_hashes) > 0, F.flatten(chunks)).otherwise(F.array())

    def selected(self, hashes: Column) -> Column:
        """Select each window's rightmost minimum by width doubling, deduplicated by position."""

        def argmin(left: Column, right: Column) -> Column:
            return F.when(hashes[right] <= hashes[left], right).otherwise(left)

        min_positions = F.transform(hashes, lambda _, pos: pos)
        width = 1
        while width < self.window:
            shift = min(width, self.window - width)
            min_positions = evaluate_once(
                min_positions,
                lambda prev: F.zip_with(
                    prev, F.slice(prev, shift + 1, F.size(prev)), argmin
                ),
            )
            width += shift
        full_windows = F.slice(
            min_positions, 1, F.greatest(F.size(hashes) - self.window + 1, F.lit(1))
        )
        return F.transform(
            F.array_distinct(full_windows),
            lambda pos: F.struct(*alias_columns(position=pos, hash=hashes[pos])),
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add or replace `marks`, the fingerprint of each document's full text.

    Requires no shuffle. Duplicate rows and nulls in other columns are preserved.
    """
    return docs.withColumn("marks", winnowing.marks("text"))


def format_fingerprint(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda entry: F.concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return F.array_join(pairs, ",")


def jaccard_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    hashes = as_column(left)["hash"], as_column(right)["hash"]
    intersection_size = F.size(F.array_intersect(*hashes))
    union_size = F.size(F.array_union(*hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_shared_passages(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Find duplicated passages, returning `doc_id`, `position`, `first_doc_id`, `first_position`.

    Each hash is linked to its first occurrence in the document with the smallest id, so the output
    grows per document rather than per document pair. Rows with a null id are dropped.
    """
    hashes = materialize(
        docs.select("doc_id", F.inline_outer(winnowing.marks("text")))
    ).dropna()
    first_seen = hashes.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("first")
    )
    duplicates = lookup_join(hashes, first_seen, "hash", "inner").filter(
        "first.doc_id < doc_id"
    )
    origin_cols = alias_columns(
        first_doc_id="first.doc_id", first_position="first.position"
    )
    return duplicates.select("doc_id", "position", *origin_cols)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )
