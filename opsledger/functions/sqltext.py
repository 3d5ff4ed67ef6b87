"""Helpers that write DuckDB SQL stating what a query returns.

The operators keep such SQL beside their code as an independent statement of their result;
the tests run it with DuckDB over the same raw tables and compare.

DuckDB reads ``0.98`` as a DECIMAL and rounds the binary double, while Spark rounds the
value's decimal form, so literals are cast to DOUBLE and rounding goes through the value's
text form.
"""

from __future__ import annotations


def r(expr: str, n: int) -> str:
    """Round half away from zero on the decimal form of a double."""
    return f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {n}) AS DOUBLE)"


def div(a: str, b: str) -> str:
    """a / b as doubles, NULL when b is 0 or NULL."""
    return f"(CAST(({a}) AS DOUBLE) / NULLIF(CAST(({b}) AS DOUBLE), 0))"


def pct(a: str, b: str) -> str:
    """a * 100 / b."""
    return div(f"CAST(({a}) AS DOUBLE) * 100.0", b)


def ratio_pct(a: str, b: str) -> str:
    """a / b * 100."""
    return f"({div(a, b)} * 100.0)"


def d(x: float) -> str:
    """A DOUBLE literal."""
    return f"CAST({x!r} AS DOUBLE)"


def mean_2dp(x: str) -> str:
    """Exact mean of a 2-decimal column, NULLs skipped."""
    return f"(CAST(SUM(CAST({x} AS DECIMAL(30,2))) AS DOUBLE) / NULLIF(COUNT({x}), 0))"


def status(p: str, tol: float = 2.0) -> str:
    return (
        f"CASE WHEN ({p}) >= {d(tol)} THEN 'Above Plan' WHEN ({p}) >= {d(-tol)} THEN 'On Plan' "
        f"ELSE 'Below Plan' END"
    )


def tier(x: str, high: float, medium: float, labels=("High", "Medium", "Low")) -> str:
    return (
        f"CASE WHEN ({x}) > {d(high)} THEN '{labels[0]}' WHEN ({x}) > {d(medium)} THEN "
        f"'{labels[1]}' ELSE '{labels[2]}' END"
    )


def with_ctes(*parts: str) -> str:
    """``WITH a AS (...), b AS (...) SELECT ...``: all parts but the last are CTEs."""
    *ctes, select = parts
    return ("WITH " + ",\n".join(ctes) + "\n" + select) if ctes else select
