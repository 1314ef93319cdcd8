"""Run a named job and its SQL statement of the same result side by side."""

from __future__ import annotations

import importlib.resources as res

from tests.oracle import assert_same, duck


def sql_text(name: str) -> str:
    return res.files("scorekit.plans").joinpath("sql", f"{name}.sql").read_text()


def check(spark, job, name, folder, keys, rtol=1e-9, atol=1e-9):
    got = job(spark, folder)
    expected = duck(sql_text(name), folder)
    assert_same(got, expected, keys, rtol, atol)
