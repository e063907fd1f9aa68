"""DuckDB SQL statements of what each job computes, for cross-checking the jobs.

Each ``<name>.sql`` file beside the jobs is written independently of the Spark
plans.  A file may start with ``-- uses: a, b`` to build on the statements of
other files, which are then bound as common table expressions, so every
composed statement reads only the raw tables.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent


@lru_cache(maxsize=None)
def _text(name: str, extra_dir: Path | None = None) -> str:
    if extra_dir is not None and (extra_dir / f"{name}.sql").exists():
        return (extra_dir / f"{name}.sql").read_text(encoding="utf-8")
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(name: str, extra_dir: Path | None = None) -> list[str]:
    first = _text(name, extra_dir).splitlines()[0]
    if first.startswith("-- uses:"):
        return [u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip()]
    return []


def _dependencies(name: str, seen: list[str], extra_dir: Path | None = None) -> list[str]:
    for dep in _uses(name, extra_dir):
        if dep not in seen:
            _dependencies(dep, seen, extra_dir)
            seen.append(dep)
    return seen


def available() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str, extra_dir: str | Path | None = None) -> str:
    """The self-contained DuckDB statement of ``name`` over the raw tables.

    ``extra_dir`` is a further folder of statements, searched first.
    """
    extra = Path(extra_dir) if extra_dir is not None else None
    deps = _dependencies(name, [], extra)
    body = _text(name, extra).rstrip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d, extra).rstrip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
