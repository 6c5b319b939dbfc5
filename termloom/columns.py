"""Configurable column names and column validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that can appear in the same table and therefore need distinct column names.
_TABLE_COLUMN_GROUPS = (
    ("doc_id", "doc_name", "doc_path", "raw_text", "n_raw_words", "words"),
    (
        "doc_id",
        "doc_name",
        "doc_path",
        "document",
        "token",
        "tf",
        "df",
        "idf",
        "tf_idf",
        "position",
    ),
    ("query_id", "query_text", "keyword"),
    ("query_id", "position", "doc_id", "doc_name", "doc_path", "n_matched", "doc_rank"),
)


@dataclass(frozen=True)
class Columns:
    """Mapping from each role (canonical column name) to its name in the caller's tables.

    Operators use role names internally. ``take`` and ``give`` rename columns on input and output,
    so a configured name can never collide with an intermediate column.
    """

    doc_id: str = "doc_id"
    doc_name: str = "doc_name"
    doc_path: str = "doc_path"
    raw_text: str = "raw_text"
    n_raw_words: str = "n_raw_words"
    words: str = "words"
    document: str = "document"
    token: str = "token"
    tf: str = "tf"
    df: str = "df"
    idf: str = "idf"
    tf_idf: str = "tf_idf"
    query_id: str = "query_id"
    query_text: str = "query_text"
    keyword: str = "keyword"
    position: str = "position"
    n_matched: str = "n_matched"
    doc_rank: str = "doc_rank"

    def __post_init__(self) -> None:
        for roles in _TABLE_COLUMN_GROUPS:
            role_by_name: dict[str, str] = {}
            for role, name in zip(roles, self.names(*roles)):
                first_role = role_by_name.setdefault(name.lower(), role)
                if first_role != role:
                    raise ValueError(
                        f"Column names clash: {first_role} and {role} are both called {name!r}"
                    )

    def names(self, *roles: str) -> list[str]:
        """Return the configured column names for the given roles."""
        return [getattr(self, role) for role in roles]

    def take(
        self, table: DataFrame, *roles: str, keep: Iterable[str] = ()
    ) -> DataFrame:
        """Select the ``roles`` columns, renamed to their role names, and the ``keep`` columns unchanged."""
        keep = list(keep)
        require_columns(table, self.names(*roles) + keep)
        return table.select(*map(named, self.names(*roles) + keep)).toDF(*roles, *keep)

    def give(self, table: DataFrame) -> DataFrame:
        """Rename every role column in a result to its configured name."""
        name_by_role = asdict(self)
        return table.toDF(*(name_by_role.get(name, name) for name in table.columns))


DEFAULT_COLUMNS = Columns()


def named(name: str) -> Column:
    """Return a top-level column by its literal name, quoted to allow dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``table`` is missing any column in ``names``."""
    existing_columns = {name.lower() for name in table.columns}
    missing = [name for name in names if name.lower() not in existing_columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; the table has {table.columns}")


def forbid_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``table`` already has a column that is about to be computed."""
    existing_columns = {name.lower() for name in table.columns}
    conflicts = [name for name in names if name.lower() in existing_columns]
    if conflicts:
        raise ValueError(
            f"Input columns {conflicts} clash with computed columns; rename them or choose other names"
        )
