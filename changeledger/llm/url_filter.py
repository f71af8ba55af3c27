"""URL allowlist and blocklist matching, implemented as a sort-merge range join.

Reversing a host's labels (`com.example.www.`) makes a domain and its subdomains contiguous in key
order. URLs and rules are range-partitioned and sorted together, then matched in a single pass
using a stack of active nested rules. Neither side is broadcast, so the rule list can be as large
as the crawl, and the URLs of a skewed host are salted across many partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.llm.ordering import Ranges
from changeledger.llm.tables import wrap_rows_in_struct, sanitize_text
from changeledger.operators.joins import union_by_name

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match `url` against `rules`, adding `host`, `path`, the matched `rule` and its `verdict`.

    A rule has a `verdict`, a `host` and a `path`. It matches URLs on that host or any subdomain
    whose path starts with the rule's path. The longest rule (host plus path) wins; ties go to the
    longer host, then to `block`. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`. It is ASCII-lowercased and keeps
    any port or user info. A URL that is null or lacks `://` has an empty host and path. Each input
    row produces one output row, including duplicates. Existing columns with the four output names
    are replaced. All other columns are shuffled, so select only those you need. Rules without a
    host or a verdict are ignored, and a null rule path matches every path.
    """
    url = sanitize_text("url")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = wrap_rows_in_struct(
        pages, *alias_columns(host=_ascii_lower(host), path=path)
    )
    urls = urls.withColumn("key", _reverse_host("host"))
    rules = (
        rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
        .select(
            "verdict",
            *alias_columns(
                host=_ascii_lower(sanitize_text("host")), path=sanitize_text("path")
            ),
        )
        .distinct()
        .withColumn("key", _reverse_host("host"))
    )

    # "/" sorts right after "." and never occurs in a host, so it works as both the upper bound of
    # a domain's key range and the salt separator.
    salted_key = F.concat("key", F.lit("/"), F.hex(F.hash(F.to_json("row"))))
    upper_bound = F.concat(F.left("key", F.length("key") - 1), F.lit("/"))
    ranges = Ranges.of(urls, salted_key)
    covered_ranges = F.sequence(ranges.number(F.col("key")), ranges.number(upper_bound))
    merged = (
        union_by_name(
            [
                urls.withColumn("range", ranges.number(salted_key)),
                rules.withColumn("range", F.explode(covered_ranges)),
            ]
        )
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions("key", F.isnull("verdict"))
        .drop("range")
    )
    evaluated = merged.mapInArrow(
        _match_sorted_rules, f"{merged.schema.toDDL()}, rule string"
    )
    added_cols = ("host", "path", "rule", "verdict")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    )
    return evaluated.fillna({"verdict": default}).select(*passthrough_cols, *added_cols)


@dataclass
class _HostRules:
    """The rules for one host: verdicts by path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield the rules matching `path` as tuples that compare by precedence."""
        for length in self.lengths:
            if verdict := self.verdicts.get(prefix := path[:length]):
                yield len(self.host) + len(prefix), len(
                    self.host
                ), self.host + prefix, verdict


def _match_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rule_stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while rule_stack and not key.startswith(rule_stack[-1].key):
                rule_stack.pop()
            if verdict is None:
                matches = (
                    match for rules in rule_stack for match in rules.fitting(path)
                )
                best_matches.append(max(matches, default=(0, 0, None, None)))
                continue
            if not rule_stack or rule_stack[-1].key != key:
                rule_stack.append(_HostRules(key, host))
            rule_stack[-1].add(path, verdict)
        rule, verdict = (
            pa.array([match[i] for match in best_matches], pa.string()) for i in (2, 3)
        )
        urls = batch.filter(batch["verdict"].is_null())
        urls = urls.set_column(
            urls.schema.get_field_index("verdict"), "verdict", verdict
        )
        yield urls.append_column("rule", rule)


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
