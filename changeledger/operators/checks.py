"""Declarative data quality checks, evaluated together to produce a single report."""

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import lookup_join, find_orphans, union_by_name
from changeledger.runtime import run_in_parallel, materialize

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Empty strings do not count as null."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(F.isnull(self.column))


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. Each duplicated value counts as one violation."""

    name: ClassVar[str] = "unique"
    model: str
    column: str

    def violations(self, models: Models) -> DataFrame:
        non_null_df = models[self.model].filter(F.isnotnull(self.column))
        return non_null_df.groupBy(self.column).count().filter("count > 1")


@dataclass(frozen=True)
class Relationship:
    """Check that every non-null foreign key exists in the `parent` column of the same name."""

    name: ClassVar[str] = "relationships"
    model: str
    column: str
    parent: str

    def violations(self, models: Models) -> DataFrame:
        non_null_df = models[self.model].filter(F.isnotnull(self.column))
        return find_orphans(non_null_df, models[self.parent], self.column)

    def unknown_values(
        self, models: Models, include_invalid_keys: bool = False
    ) -> DataFrame:
        """Return the orphan keys, materialized so that Spark knows how small the result is.

        `count` is a key's row count in the parent, so 0 for orphans. `include_invalid_keys` also
        returns the parent's null and duplicate keys, which are counted in the same pass.
        """
        key_col = F.col(self.column)
        row_count = F.col("count")
        child_keys = (
            models[self.model]
            .filter(key_col.isNotNull())
            .select(key_col, *alias_columns(count=F.lit(0)))
        )
        parent_keys = models[self.parent].select(
            key_col, *alias_columns(count=F.lit(1))
        )
        counts = (
            union_by_name([child_keys, parent_keys])
            .groupBy(key_col)
            .agg(*alias_columns(count=F.sum(row_count)))
        )
        is_violation = (
            (row_count != 1) | key_col.isNull()
            if include_invalid_keys
            else row_count == 0
        )
        return materialize(counts.filter(is_violation))


Check = NotNull | Unique | Relationship


def primary_key(model: str, column: str) -> list[Check]:
    return [NotNull(model, column), Unique(model, column)]


def run_checks(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its violation count. A failed check does not stop the others.

    Null checks share one pass over their model. If the column also has a uniqueness check, they
    reuse its pass instead, which matters for views that are recomputed on every read.
    """
    checks = list(checks)
    results, null_counts = [], defaultdict(list)
    for check in checks:
        if isinstance(check, Relationship):
            results.append(
                _aggregate_results(
                    check.violations(models), [_result_struct(check, F.count("*"))]
                )
            )
        elif isinstance(check, Unique):
            results.append(_check_key(models[check.model], check, checks))
        elif Unique(check.model, check.column) not in checks:
            null_counts[check.model].append(
                _result_struct(check, F.count_if(F.isnull(check.column)))
            )
    results += [
        _aggregate_results(models[model], counts)
        for model, counts in null_counts.items()
    ]
    return union_by_name(results).withColumn("passed", F.col("failures") == 0)


def find_violations(
    models: Models, checks: Sequence[Check], get_id_cols: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per check and failing record, with its number of `failures`.

    `get_id_cols` returns the columns that identify a record in a model. If the model has a
    uniqueness check, they may reference only the checked column. All other checks on a model share
    a single pass, and a referenced key is validated in the pass that finds orphan keys.
    """
    parent_checks = {
        c: Unique(c.parent, c.column) for c in checks if isinstance(c, Relationship)
    }
    tasks = (
        partial(check.unknown_values, models, unique_check in checks)
        for check, unique_check in parent_checks.items()
    )
    invalid_keys = dict(
        zip(
            parent_checks, run_in_parallel(models[checks[0].model].sparkSession, *tasks)
        )
    )
    parent_key_counts = {
        unique_check: invalid_keys[check]
        for check, unique_check in parent_checks.items()
    }

    model_violations, row_checks = [], defaultdict(list)
    for check in checks:
        if isinstance(check, Unique):
            counts = parent_key_counts.get(
                check, models[check.model].groupBy(check.column).count()
            )
            model_violations.append(
                (check.model, _find_key_violations(counts, check, checks))
            )
        elif (
            isinstance(check, Relationship)
            or Unique(check.model, check.column) not in checks
        ):
            row_checks[check.model].append(check)
    model_violations += [
        (name, _find_row_violations(models[name], model_checks, invalid_keys))
        for name, model_checks in row_checks.items()
    ]
    violations = union_by_name(
        df.select("_offence.*", *get_id_cols(model)) for model, df in model_violations
    )
    return violations.groupBy(violations.drop("failures").columns).agg(
        *alias_columns(failures=F.sum("failures"))
    )


def _find_key_violations(
    counts: DataFrame, unique_check: Unique, checks: Sequence[Check]
) -> DataFrame:
    is_null = F.isnull(unique_check.column)
    row_count = F.col("count")
    rules = [(~is_null & (row_count > 1), _result_struct(unique_check, F.lit(1)))]
    if (not_null_check := NotNull(unique_check.model, unique_check.column)) in checks:
        rules.append((is_null, _result_struct(not_null_check, row_count)))
    return _explode_violations(counts, rules)


def _find_row_violations(
    df: DataFrame,
    checks: Sequence[Check],
    invalid_keys: Mapping[Relationship, DataFrame],
) -> DataFrame:
    rules = []
    for index, check in enumerate(checks):
        is_violation = F.isnull(check.column)
        if isinstance(check, Relationship):
            flag_col = f"_unknown{index}"
            orphan_keys = invalid_keys[check].filter("count = 0").drop("count")
            df = lookup_join(
                df, orphan_keys.withColumn(flag_col, F.lit(True)), check.column
            )
            is_violation = F.isnotnull(flag_col)
        rules.append((is_violation, _result_struct(check, F.lit(1))))
    return _explode_violations(df, rules)


def _explode_violations(df: DataFrame, rules: list[tuple[Column, Column]]) -> DataFrame:
    """Return each row once per violated rule, with that rule's result struct in `_offence`."""
    # This filter does not affect the result, but lets scans skip files that contain no nulls.
    failing_df = df.filter(
        reduce(operator.or_, (is_violation for is_violation, _ in rules))
    )
    results = F.array_compact(
        F.array(*(F.when(is_violation, result) for is_violation, result in rules))
    )
    return failing_df.withColumn("_offence", F.explode(results))


def _check_key(df: DataFrame, unique_check: Unique, checks: list[Check]) -> DataFrame:
    is_null = F.isnull(unique_check.column)
    row_count = F.col("count")
    failures = {
        unique_check: F.count_if(~is_null & (row_count > 1)),
        NotNull(unique_check.model, unique_check.column): F.coalesce(
            F.sum(F.when(is_null, row_count)), F.lit(0)
        ),
    }
    results = [
        _result_struct(check, count)
        for check, count in failures.items()
        if check in checks
    ]
    return _aggregate_results(df.groupBy(unique_check.column).count(), results)


def _result_struct(check: Check, failures: Column) -> Column:
    return F.struct(
        *alias_columns(
            model=F.lit(check.model),
            column_name=F.lit(check.column),
            check_name=F.lit(check.name),
            failures=failures,
        )
    )


def _aggregate_results(df: DataFrame, results: list[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
