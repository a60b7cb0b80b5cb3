"""Spark SQL builders for array operations within a single row, which need no shuffle."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once even when referenced inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(numbers: str) -> str:
    """Build SQL for an array's prefix sums by doubling strides. A fold would copy its growing result at every step."""
    strides = "transform(sequence(0, int(log2(greatest(size(addends), 1)))), bit -> shiftleft(1, bit))"
    scan_step = (
        "transform(sums, (total, at) -> total + coalesce(get(sums, at - stride), 0))"
    )
    return let(
        "addends",
        numbers,
        f"aggregate({strides}, addends, (sums, stride) -> {scan_step})",
    )


def group_by_field(structs: str, field: str) -> str:
    """Group structs by their non-null first ``field``, returning each group's minimum (``head``) and count (``members``)."""
    key_changed = (
        f"get(sorted, at - 1).{field} IS DISTINCT FROM get(sorted, at).{field}"
    )
    group_struct = "struct(get(sorted, border) AS head, get(borders, number + 1) - border AS members)"
    groups = f"filter(transform(borders, (border, number) -> {group_struct}), each -> each.members IS NOT NULL)"
    boundaries = f"filter(sequence(0, size(sorted)), at -> {key_changed})"
    return let("sorted", f"sort_array({structs})", let("borders", boundaries, groups))
