"""Jobs of the pipeline: silver cleaning and dimensions, gold reports, governance.

``sql/`` holds, for some jobs, a plain SQL statement of what the job returns
over the bronze tables (registered as views under their names). It is the
independent statement the tests check the DataFrame code against.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns.

    A file that starts with ``-- Over: a, b`` reads the results of jobs ``a``
    and ``b``, whose statements are put before its own.
    """
    text = (resources.files(__name__) / "sql" / f"{name}.sql").read_text()
    first, rest = text.split("\n", 1)
    if not first.startswith("-- Over: "):
        return text
    parts = [f"{n} AS (\n{result_sql(n)}\n)" for n in first.removeprefix("-- Over: ").split(", ")]
    return f"WITH {', '.join(parts)}\n{rest}"


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in (resources.files(__name__) / "sql").iterdir()
                  if p.name.endswith(".sql"))
