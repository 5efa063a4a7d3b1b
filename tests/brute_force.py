"""Brute-force reference implementation of row-level security that computes each principal's visible rows."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from tests.support import InputTables
from tillhouse.jobs.warehouse_sql import FACT_ROWS
from tillhouse.model import FACT_SALES


class GovernanceOracle:
    """Test oracle that holds the fact table, grants and policies in plain Python. DuckDB evaluates the predicates."""

    def __init__(self, tables: InputTables, fact_sql: str = FACT_ROWS):
        self._tables = InputTables(tables.dir)
        self._admitted = {}
        self._tables.execute(f"CREATE TABLE fact AS {fact_sql}")
        self.fact = self._tables.sql("FROM fact ORDER BY rowid").to_pylist()
        self.grants = set(tables.rows("FROM layer_grants"))
        self.policies = {
            (table, name): policy
            for table, name, *policy in tables.rows("FROM row_policies")
        }

    def admitted(self, predicate: str) -> frozenset | None:
        """Return the IDs of the rows matching the predicate, or ``None`` if the predicate is invalid."""
        if predicate not in self._admitted:
            try:
                is_boolean = self._tables.sql(
                    f"SELECT {predicate} FROM fact LIMIT 0"
                ).schema.types == ["bool"]
                row_ids = self._tables.sql(f"SELECT rowid FROM fact WHERE {predicate}")[
                    "rowid"
                ].to_pylist()
                is_valid = is_boolean and not re.search(
                    r"\b(select|random)\b", predicate, re.IGNORECASE
                )
                self._admitted[predicate] = frozenset(row_ids) if is_valid else None
            except duckdb.Error:
                self._admitted[predicate] = None
        return self._admitted[predicate]

    def may_read(self, principal: str, *layers: str) -> bool:
        layer_grants = [
            {(principal, layer, "READER"), (principal, layer, "WRITER")} & self.grants
            for layer in layers
        ]
        return (principal, "*", "JOB_USER") in self.grants and all(layer_grants)

    def readers(self) -> set[str]:
        return {
            principal
            for principal, _, _ in self.grants
            if self.may_read(principal, "core")
        }

    def visible(
        self, principal: str, table: str = FACT_SALES, policies: dict | None = None
    ) -> set[int]:
        policies = self.policies if policies is None else policies
        table_policies = [
            policy
            for (table_name, _), policy in policies.items()
            if table_name == table
        ]
        if not table_policies:
            return set(range(len(self.fact)))
        return set().union(
            *[
                self.admitted(predicate) or ()
                for grantees, predicate in table_policies
                if principal in (grantees or ())
            ]
        )

    def report(self, row_ids, *group_cols: str) -> list[tuple]:
        """Group the given rows and return each group's keys, row count, total amount and average sale amount."""
        groups = defaultdict(list)
        for row_id in row_ids:
            groups[tuple(self.fact[row_id][col] for col in group_cols)].append(
                self.fact[row_id]["total"]
            )
        result = []
        for key, totals in groups.items():
            non_null = [total for total in totals if total is not None]
            mean = (
                (sum(non_null) / len(non_null)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if non_null
                else None
            )
            result.append(
                (*key, len(totals), sum(non_null) if non_null else None, mean)
            )
        return result

    def totals(self, row_ids, *group_cols: str) -> list[tuple]:
        return [row[:-1] for row in self.report(row_ids, *group_cols)]

    def judged_changes(self) -> list[tuple]:
        """Return each distinct policy change with its validation status, oldest first."""
        tables = {
            name
            for (name,) in self._tables.rows(
                "SELECT object_name FROM catalog_objects WHERE kind = 'table'"
            )
        }
        results = []
        for change in self._tables.rows(
            "SELECT DISTINCT * FROM policy_changes ORDER BY changed_at, change_id"
        ):
            _, _, table, name, _, predicate = change
            if None in (table, name, predicate):
                status = "incomplete"
            elif table not in tables:
                status = "bad_table"
            else:
                status = (
                    "bad_predicate" if self.admitted(predicate) is None else "accepted"
                )
            results.append((*change, status))
        return results

    def versions(self) -> dict[tuple, list]:
        """Return each policy's version history as (grantees, predicate, changed_at, change_id), oldest first."""
        versions = defaultdict(
            list,
            {key: [(*policy, None, None)] for key, policy in self.policies.items()},
        )
        for (
            change_id,
            changed_at,
            table,
            name,
            grantees,
            predicate,
            status,
        ) in self.judged_changes():
            if status == "accepted":
                versions[table, name].append(
                    (grantees, predicate, changed_at, change_id)
                )
        return versions
