"""Reference implementations in DuckDB SQL, used to verify query results in tests.

Each file contains one SELECT, written for clarity rather than scale. It may reference the input
tables and other files by name. `FROM tfidf(articles := other)` expands to the file `tfidf` with
every reference to `articles` replaced by `other`.
"""

import functools
import re
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+) := (\w+)\))?")


def names() -> list[str]:
    return sorted(_read_sql_files(__name__))


def build_statement(name: str, package: str = __name__) -> str:
    """Build a self-contained statement from a SQL file, including its dependencies as CTEs.

    Files in another `package` can reference the files in this one.
    """
    sql_by_name = _read_sql_files(__name__) | _read_sql_files(package)
    cte_names: dict[str, str] = {}

    @functools.cache
    def resolve_relation(name: str, overrides: tuple[tuple[str, str], ...]) -> str:
        if name in dict(overrides) or name not in sql_by_name:
            return dict(overrides).get(name, name)

        def rewrite_reference(match: re.Match) -> str:
            clause, relation, original, replacement = match.groups()
            new_overrides = (
                ((original, resolve_relation(replacement, overrides)),)
                if original
                else ()
            )
            return f"{clause} {resolve_relation(relation, overrides + new_overrides)}"

        body = _RELATION_PATTERN.sub(rewrite_reference, sql_by_name[name])
        return cte_names.setdefault(body, f"{name}_{len(cte_names)}")

    final_relation = resolve_relation(name, ())
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for body, alias in cte_names.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {final_relation}"


@functools.cache
def _read_sql_files(package: str) -> dict[str, str]:
    files = (
        entry
        for entry in resources.files(package).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files
    }
