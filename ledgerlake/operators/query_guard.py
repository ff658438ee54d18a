"""Decide whether a generated text may run: one query that reads one view and nothing else.

A guard rail, not a sandbox.  The text is parsed, not analysed, so nothing of it
runs and no table or file is looked at before it has passed.
"""

import functools
import json
import re

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

# Built-in functions that run JVM code.
_FORBIDDEN_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
# Parts of a plan that run a program or take a name from an expression.
_FORBIDDEN_PARTS = {"ScriptTransformation", "PlanWithUnresolvedIdentifier", "ExpressionWithUnresolvedIdentifier"}
_FENCE = re.compile(r"^\s*```[A-Za-z]*\s*\n(.*?)\n\s*```\s*$", re.DOTALL)


class Refused(Exception):
    """Why a text may not run."""


def unwrap(code: str) -> str:
    """Remove a surrounding code fence and final semicolons."""
    m = _FENCE.match(code)
    return bare(m.group(1) if m else code)


def bare(code: str) -> str:
    """Remove final semicolons."""
    return code.strip().rstrip("; \n\t").strip()


def as_subquery(body: str) -> str:
    """A query inside another one: a statement that isn't a query doesn't parse."""
    # Line breaks keep a trailing "-- comment" from swallowing the rest.
    return f"SELECT * FROM (\n{body}\n) AS generated"


@functools.cache
def _built_in(spark: SparkSession) -> frozenset[str]:
    return frozenset(r[0].lower() for r in spark.sql("SHOW SYSTEM FUNCTIONS").collect())


class _Reader:
    """Walks Spark's parsed plan, keeping the names that WITH defines to where they hold."""

    def __init__(self, view: str, functions: frozenset[str]):
        self.view, self.functions, self.reads_view = view.lower(), functions, False

    def value(self, part, scope: frozenset[str]) -> None:
        """Any part of the plan's JSON; a list of nodes is a tree, parents before children."""
        if isinstance(part, list) and part and isinstance(part[0], dict) and "num-children" in part[0]:
            self.tree(part, 0, scope)
        elif isinstance(part, (list, dict)):
            for inner in part.values() if isinstance(part, dict) else part:
                self.value(inner, scope)

    def tree(self, nodes: list[dict], at: int, scope: frozenset[str]) -> int:
        node = nodes[at]
        kind = node["class"].rsplit(".", 1)[-1]
        if kind == "UnresolvedWith":
            for name, query in ((c["_1"].lower(), c["_2"]) for c in node["cteRelations"]):
                if "," in name:  # it could pass for a name of several parts
                    raise Refused(f"relation not allowed: {name}")
                # A query sees the names before it, and its own only if it is recursive.
                self.value(query, scope | {name} if node.get("allowRecursion") else scope)
                scope |= {name}
        else:
            self.check(kind, node, scope)
            for field, inner in node.items():
                if field != "class":
                    self.value(inner, scope)
        at += 1
        for _ in range(node["num-children"]):
            at = self.tree(nodes, at, scope)
        return at

    def check(self, kind: str, node: dict, scope: frozenset[str]) -> None:
        if kind == "UnresolvedRelation":
            # The parts of a name stand in brackets, with ", " between them: a name of several parts is never in `scope`.
            name = node["multipartIdentifier"][1:-1].lower()
            if name not in scope and name != self.view:
                raise Refused(f"relation not allowed: {name}")
            self.reads_view |= name not in scope
        elif kind == "UnresolvedTableValuedFunction":
            raise Refused(f"relation not allowed: {node['name'][1:-1].lower()}()")
        elif kind == "UnresolvedFunction":
            name = node["nameParts"][1:-1].lower()
            if name not in self.functions or name in _FORBIDDEN_FUNCTIONS:
                raise Refused(f"function not allowed: {name}")
        elif kind in _FORBIDDEN_PARTS:
            raise Refused(f"function not allowed: {kind}")


def check_body(spark: SparkSession, body: str, view: str) -> str | None:
    """Why a query text may not run, or None when it passes.

    It must be one query that reads `view`, besides it only names that its own
    WITH defines where they are used, and calls only functions that come with
    Spark.  A query with a mistake in its syntax passes: it fails with Spark's
    message when it is planned.
    """
    if not body:
        return "empty"
    if not re.match(r"^(\s|--[^\n]*\n|/\*.*?\*/|\()*(select|with)\b", body, re.IGNORECASE | re.DOTALL):
        return "not a query"
    reader = _Reader(view, _built_in(spark))
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(as_subquery(body))
        reader.value(json.loads(plan.toJSON()), frozenset())
    except ParseException:
        return "more than one statement" if ";" in body else None
    except Refused as reason:
        return str(reason)
    return None if reader.reads_view else f"doesn't read {view}"
