"""Finding credentials, and telling live ones from examples by who holds them across the corpus.

A key from a tutorial turns up in many repositories of many owners. A leaked key stays with its
owner, however often that owner copies it. So candidates are hashed and counted by distinct
repositories and owners over all documents, and each gets a status:

| Status | Meaning |
| --- | --- |
| `example` | Held by many owners in many repositories |
| `placeholder` | Not widely copied, but too regular to be a credential, or marked as a dummy |
| `live` | Looks random, and has one owner |
| `shared` | Looks random, and has a few owners, as after a fork |

Only documents that may hold a candidate are stored or shuffled, and only hashes are counted.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import named
from changeledger.llm.tables import whole_text
from changeledger.operators.joins import lookup
from changeledger.runtime import materialize

# Patterns that are always reported, each with the least length of its value, which is group 1.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Any other long word with letters and digits. Only its ownership can make it a finding.
OPAQUE = "opaque"
_OPAQUE_PATTERN = r"[A-Za-z0-9+_-]{20,}"
KINDS = (*BASE_PATTERNS, OPAQUE)
MASK = "[SECRET]"

# Words with which people mark dummy values.
_DUMMY_WORDS = r"(?i)changeme|dummy|example|placeholder|redacted|sample|xxxx|your"
_MIN_ENTROPY_BITS = 2.8
_MIN_SWITCH_SHARE = 0.3

_CANDIDATE = pa.struct(
    {
        "start": "int32",
        "order": "int32",
        "end": "int32",
        "hash": "binary",
        "looks_live": "bool",
    }
)
_CANDIDATES = (
    "array<struct<start int, order int, end int, hash binary, looks_live boolean>>"
)


@dataclass(frozen=True)
class Ownership:
    """The columns that say where a document is from, and how far an example must have spread.

    All nulls in one of these columns count as one repository or one owner.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def scan_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    keep: Sequence[str] = ("doc_id",),
    whole_matches: bool = False,
) -> DataFrame:
    """One row per row of `docs`: the columns `keep` and the array `secrets`.

    A secret has `kind`, `start` and `end` (code points from 0, the end excluded), `status`,
    `repositories` and `owners`. They are ordered by start and then as in `KINDS`. The leftmost
    non-overlapping matches of each base pattern are always there, and may overlap those of another.
    An `opaque` word is added if it overlaps none and is `live`, or is `shared` and a base pattern
    found the same value somewhere.

    An `assign` span is the assigned value; with `whole_matches` it begins at the keyword before it.
    Status and overlap go by the value either way.

    A null or empty text has no secrets. Repeated rows give repeated results but count once towards
    ownership, and columns that are not named are ignored.
    """
    clean, suspect = _split_by_candidates(
        docs, ownership, F.struct(*keep), whole_matches
    )
    none = F.array().cast(suspect.schema["secrets"].dataType)
    return (
        clean.withColumn("secrets", none)
        .unionByName(suspect)
        .select("row.*", "secrets")
    )


def redact_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), mask: str = MASK
) -> DataFrame:
    """Replace every secret of `scan_secrets` by `mask`, except the widely copied examples.

    Overlapping spans become one mask. All rows and columns stay, a null text stays null, and a
    column `n_chars` is brought up to date where the text changed.
    """

    @F.udf("string", useArrow=True)
    def masked(text: str, starts: list[int], ends: list[int]) -> str:
        pieces, done = [], 0
        for start, end in zip(starts, ends):
            if start >= done:
                pieces += [text[done:start], mask]
            done = max(done, end)
        return "".join([*pieces, text[done:]])

    clean, suspect = _split_by_candidates(docs, ownership, F.struct("*"))
    spans = F.filter("secrets", lambda secret: secret.status != "example")
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType)
        )
    redacted = suspect.withColumn(
        "masked", masked(whole_text("row.text"), spans.start, spans.end)
    )
    redacted = redacted.select(
        F.when(F.size(spans) > 0, row).otherwise(F.col("row")).alias("row")
    )
    return clean.unionByName(redacted).select("row.*")


def find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """The kind, start and end of everything in `text` that could be a credential."""
    return ((kind, start, end) for kind, _, start, end in _matches(text))


def _matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Each candidate's kind, the start of its whole match, and the start and end of its value."""
    covered = bytearray(len(text))
    for kind, (pattern, shortest) in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= shortest:
                covered[start:end] = b"\1" * (end - start)
                yield kind, match.start(), start, end
    for match in re.finditer(_OPAQUE_PATTERN, text):
        if not any(covered[slice(*match.span())]) and _is_scrambled(match[0]):
            yield OPAQUE, match.start(), *match.span()


def _split_by_candidates(
    docs: DataFrame, ownership: Ownership, row: Column, whole_matches: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The `row` of documents without candidates, and the `row` and `secrets` of the others."""

    def search(texts: pa.Array) -> pa.Array:
        return _candidates(texts, whole_matches)

    # The mark keeps the optimizer from scanning a text again for the filter.
    candidates = F.arrow_udf(search, _CANDIDATES).asNondeterministic()
    scanned = docs.select(
        *named(row=row, candidates=candidates(whole_text())),
        *named(
            repository=F.xxhash64(ownership.repository),
            owner=F.xxhash64(ownership.owner),
        ),
    )
    has_any = F.size("candidates") > 0
    suspect = materialize(
        scanned.filter(has_any).withColumn("id", F.monotonically_increasing_id())
    )

    found = suspect.select("id", "repository", "owner", F.inline("candidates"))
    judged = lookup(found, _statuses(found, ownership), "hash", "inner")
    is_base = F.col("order") < len(BASE_PATTERNS)
    reported = judged.filter(
        is_base | F.expr("status = 'live' OR status = 'shared' AND declared")
    )
    kind = F.get(F.lit(list(KINDS)), "order").alias("kind")
    secret = F.struct(kind, "start", "end", "status", "repositories", "owners").alias(
        "secret"
    )
    in_order = F.sort_array(F.collect_list(F.struct("start", "order", secret)))
    secrets = reported.groupBy("id").agg(in_order["secret"].alias("secrets"))
    suspect = suspect.join(secrets, "id", "left")
    return (
        scanned.filter(~has_any).select("row"),
        suspect.select("row", F.coalesce("secrets", F.array()).alias("secrets")),
    )


def _statuses(found: DataFrame, ownership: Ownership) -> DataFrame:
    """Count in stages that each shrink the rows, so that no hash is gathered in one task."""
    traits = named(looks_live=F.max("looks_live"), order=F.min("order"))
    spread = (
        found.groupBy("hash", "owner", "repository")
        .agg(*traits)
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repositories"), *traits)
        .groupBy("hash")
        .agg(*named(repositories=F.sum("repositories"), owners=F.count("*")), *traits)
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    status = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    declared = F.col("order") < len(BASE_PATTERNS)
    return spread.select(
        "hash", "repositories", "owners", *named(status=status, declared=declared)
    )


def _candidates(texts: pa.Array, whole_matches: bool) -> pa.Array:
    # One linear-time pass in Arrow spares nearly all texts the slower search for positions.
    anything = "|".join(
        [*(pattern for pattern, _ in BASE_PATTERNS.values()), _OPAQUE_PATTERN]
    )
    found = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, anything)
    ).to_pylist():
        text = texts[row].as_py()
        for kind, matched_at, start, end in _matches(text):
            value = text[start:end]
            digest = hashlib.sha256(value.encode()).digest()[:16]
            first = matched_at if whole_matches else start
            found[row].append(
                (first, KINDS.index(kind), end, digest, _looks_live(value))
            )
    return pa.array(found, pa.list_(_CANDIDATE))


def _looks_live(value: str) -> bool:
    shares = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(share * math.log2(share) for share in shares)
    return entropy >= _MIN_ENTROPY_BITS and not re.search(_DUMMY_WORDS, value)


def _is_scrambled(word: str) -> bool:
    """Random words switch between digits, capitals and small letters far more often than names."""
    runs = re.findall(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+", word)
    numbers = sum(run.isdigit() for run in runs)
    return 0 < numbers < len(runs) and len(runs) >= _MIN_SWITCH_SHARE * len(word)
