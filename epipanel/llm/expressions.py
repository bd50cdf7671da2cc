"""SQL expression builders for processing arrays within a row in linear time."""

_BLOCK_SIZE = 128


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions in `body`. Each is evaluated once and may reference earlier bindings.

    An expression inside a lambda is re-evaluated for every element, and the optimizer may inline
    even a separate column into the lambda. Binding it to a lambda argument prevents this.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, step: str = "so_far + next") -> str:
    """Build a prefix scan applying `step` over the integer array named `values`, starting from 0.

    Appending to an array copies it, so results are accumulated in small blocks.
    """
    append_expr = let(
        f"array_append(results, {step})", so_far="element_at(results, -1)"
    )
    carry = "nvl(try_element_at(try_element_at(blocks, -1), -1), 0)"
    block_scan = f"""aggregate(
        slice({values}, first + 1, {_BLOCK_SIZE}), array({carry}), (results, next) -> {append_expr})"""
    return f"""flatten(aggregate(
        sequence(0, size({values}), {_BLOCK_SIZE}),
        cast(array() AS array<array<int>>),
        (blocks, first) -> array_append(blocks, slice({block_scan}, 2, {_BLOCK_SIZE}))))"""
