"""Helpers for column names from file headers, which may contain dots or duplicates."""

from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

Names = str | Sequence[str]


def to_name_list(names: Names) -> list[str]:
    """Convert a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return F.col(quoted(name))


def columns(names: Names) -> list[Column]:
    """Apply `column` to each name."""
    return [column(name) for name in to_name_list(names)]


def dedupe_names(header: Iterable[str]) -> list[str]:
    """Make names unique by giving each duplicate the first unused suffix: `.1`, `.2` and so on."""
    names: list[str] = []
    for name in header:
        candidates = (f"{name}.{n}" if n else name for n in count())
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


def dedupe_names_in_array(header: Column) -> Column:
    """Make names unique as `dedupe_names` does, for an array column with one header per row."""
    return _make_names_unique(header, lambda n: F.concat(F.lit("."), n))


def dedupe_names_with_suffix(header: Column, suffix: str = "_right") -> Column:
    """Append `suffix` to each duplicate name in a row's header until the name is unique."""
    return _make_names_unique(header, lambda n: F.repeat(F.lit(suffix), n))


def _make_names_unique(header: Column, suffix_fn: Callable[[Column], Column]) -> Column:
    def append_unique(seen: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(seen)), lambda n: F.concat(name, suffix_fn(n))
        )
        unique_name = F.when(
            F.array_contains(seen, name), F.array_except(candidates, seen)[0]
        ).otherwise(name)
        return F.array_append(seen, unique_name)

    return F.aggregate(header, F.array().cast("array<string>"), append_unique)
