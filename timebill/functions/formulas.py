"""Evaluation of stored discount formulas.

A tier's formula is text such as ``@ * 0,05`` or ``x / 8 + 2``: ``@`` or
``x`` is the gross amount, ``,`` may be the decimal point, a number may end
in an exponent such as ``e-1``, and the operators are ``+ - * / %``, unary minus, brackets and the one-argument
functions ``abs sqrt floor ceil exp log`` (natural log). Values are
doubles. Anything else is invalid: blank text, ``^``, implicit products
such as ``0.1@``, comment marks, unknown names, division or remainder by
zero and NaN or infinite results.

Text is split into tokens with a regular expression, checked against the
grammar with Python's own ``ast`` parser, and evaluated with numpy over
all rows of a batch that share the formula. It runs as an Arrow-batched
pandas UDF because formulas are data, not expressions known when the
plan is built.
"""

from __future__ import annotations

import ast
import re
import sys
from contextlib import suppress

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Allowed one-argument functions and their numpy counterparts.
FUNCTIONS = {"abs": np.abs, "sqrt": np.sqrt, "floor": np.floor, "ceil": np.ceil, "exp": np.exp, "log": np.log}

_TOKEN = re.compile(r"\s*(?:(?P<num>(?:\d+(?:[.,]\d*)?|[.,]\d+)(?:[eE][+-]?\d+)?)|(?P<fn>abs|sqrt|floor|ceil|exp|log)"
                    r"|(?P<var>[@x])|(?P<op>[-+*/%()]))")
_COMMENT_MARKS = ("--", "/*", "*/", "//")


def compile_formula(text: str | None) -> ast.expr | None:
    """The checked syntax tree of a formula over ``g``, or None when it is invalid."""
    if text is None or not text.strip() or any(m in text for m in _COMMENT_MARKS):
        return None
    pos, out = 0, []
    stripped = text.rstrip()
    while pos < len(stripped):
        m = _TOKEN.match(stripped, pos)
        if not m:
            return None
        pos = m.end()
        if m.group("num"):
            out.append(repr(float(m.group("num").replace(",", "."))))
        elif m.group("var"):
            out.append("g")
        else:
            out.append(m.group("fn") or m.group("op"))
    try:
        tree = ast.parse(" ".join(out), mode="eval").body
        return tree if _allowed(tree) else None
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


_BINOPS = (ast.Add, ast.Sub, ast.Mult, ast.Div, ast.Mod)


def _allowed(node: ast.AST) -> bool:
    if isinstance(node, ast.Constant):
        return isinstance(node.value, float)
    if isinstance(node, ast.Name):
        return node.id == "g"
    if isinstance(node, ast.UnaryOp):
        return isinstance(node.op, ast.USub) and _allowed(node.operand)
    if isinstance(node, ast.BinOp):
        return isinstance(node.op, _BINOPS) and _allowed(node.left) and _allowed(node.right)
    if isinstance(node, ast.Call):
        return (isinstance(node.func, ast.Name) and node.func.id in FUNCTIONS and len(node.args) == 1
                and not node.keywords and _allowed(node.args[0]))
    return False


def evaluate(tree: ast.expr, g: np.ndarray) -> np.ndarray:
    """Values of a checked formula for each gross amount; NaN where it cannot be evaluated."""
    with np.errstate(all="ignore"):
        value, ok = _eval(tree, g)
        return np.where(ok & np.isfinite(value), value, np.nan)


def _eval(node: ast.expr, g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(node, ast.Constant):
        return np.full(g.shape, node.value), np.ones(g.shape, bool)
    if isinstance(node, ast.Name):
        return g, ~np.isnan(g)
    if isinstance(node, ast.UnaryOp):
        v, ok = _eval(node.operand, g)
        return -v, ok
    if isinstance(node, ast.Call):
        v, ok = _eval(node.args[0], g)
        return FUNCTIONS[node.func.id](v), ok
    left, lok = _eval(node.left, g)
    right, rok = _eval(node.right, g)
    ok = lok & rok
    op = node.op
    if isinstance(op, ast.Add):
        return left + right, ok
    if isinstance(op, ast.Sub):
        return left - right, ok
    if isinstance(op, ast.Mult):
        return left * right, ok
    zero = right == 0
    safe = np.where(zero, 1.0, right)
    # Java's % keeps the sign of the dividend, like C's fmod.
    value = left / safe if isinstance(op, ast.Div) else np.fmod(left, safe)
    return value, ok & ~zero


def evaluate_batch(formula: pd.Series, gross: pd.Series) -> pd.Series:
    g = pd.to_numeric(gross, errors="coerce").to_numpy(dtype=float, na_value=np.nan)
    out = np.full(len(formula), np.nan)
    for text, idx in formula.groupby(formula, dropna=True, sort=False).indices.items():
        tree = compile_formula(text)
        if tree is not None:
            with suppress(RecursionError):  # too deep to evaluate: not valid, like any other bad formula
                out[idx] = evaluate(tree, g[idx])
    return pd.Series(out, index=formula.index)


# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_formula_udf = F.pandas_udf(evaluate_batch, T.DoubleType())


def formula_value(formula: Column, gross: Column) -> Column:
    """The formula's double value at ``gross``; NULL when it cannot be evaluated."""
    v = _formula_udf(formula, gross.cast("double"))
    return F.when(~F.isnan(v), v)


def as_decimal(value: Column, dtype: str = "decimal(32,20)") -> Column:
    """A double read back as a decimal through its shortest text; NULL when it does not fit."""
    return value.cast("string").try_cast(dtype)
