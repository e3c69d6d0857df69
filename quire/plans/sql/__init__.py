"""DuckDB reference SQL of the jobs whose results plain SQL can state, one file per query.

Each file reads the corpus tables registered as views under their names.
A file may include another file's query as a subquery (see :func:`reference_sql`).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text.

    A file may use another file's query as a subquery by writing
    ``/*include NAME*/`` where the subquery goes.
    """
    texts = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

    def expand(text: str) -> str:
        for name, body in texts.items():
            marker = f"/*include {name}*/"
            if marker in text:
                text = text.replace(marker, expand(body).strip().rstrip(";"))
        return text

    return {name: expand(text) for name, text in texts.items()}
