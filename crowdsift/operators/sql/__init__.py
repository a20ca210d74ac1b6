"""Reference SQL (DuckDB dialect) stating what several operators return.

Each ``<name>.sql`` file computes the result of the job of the same name over
the stored tables registered as views under their table names. The test
suite runs them with DuckDB and compares the Spark results row by row.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL text of ``name``; ``{{other}}`` is replaced by the text of ``other``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for other in names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, _strip_comments(load(other)))
    return text


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
