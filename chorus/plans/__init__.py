"""End-to-end jobs over the landed tables.

Each job takes a session and the folder that holds the tables, and returns a
DataFrame.  Jobs that publish tables or keep stream state write under the
shared folder named by ``spark.checkpoint.dir`` (see ``chorus.session``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Shared named subqueries, in the order they may depend on each other.
_PREFIXES = {
    "latest_posts": [],
    "stop_words": [],
    "corpus_model": ["stop_words"],
    "lexicon": [],
    "valid_ratings": [],
    "friend_sets": [],
    "feature_points": [],
    "media_items": [],
    "categorized_sentences": ["lexicon"],
    "categorized_scores": ["stop_words", "corpus_model"],
}


def result_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named like the tables.

    The statements are kept beside the jobs as ``<name>.sql``.  A first line
    ``-- uses: a, b`` names shared subqueries (``a.sql``, ``b.sql``), which are
    put in front of the statement as one WITH clause.
    """
    body = (_HERE / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    wanted: list[str] = []
    if first.startswith("-- uses:"):
        for use in (u.strip() for u in first[len("-- uses:"):].split(",")):
            for dep in [*_PREFIXES[use], use]:
                if dep not in wanted:
                    wanted.append(dep)
    if not wanted:
        return body
    ordered = [p for p in _PREFIXES if p in wanted]
    parts = ",\n".join((_HERE / f"{p}.sql").read_text().strip() for p in ordered)
    return "WITH " + parts + "\n" + body


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PREFIXES)
