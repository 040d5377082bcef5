"""SQL expressions for relative file paths. Slicing by byte offset lets Spark avoid scanning the characters."""


def strip_prefix(path: str, prefix: str) -> str:
    """Remove a leading prefix and the slash that follows it."""
    return f"string(substring(binary({path}), octet_length({prefix}) + 2))"


def file_name(path: str) -> str:
    """Return the last segment of a path."""
    return f"substring_index({path}, '/', -1)"


def parent_prefix(path: str) -> str:
    """Return everything before the last segment, including the trailing slash."""
    return _drop_last_bytes(path, f"octet_length({file_name(path)})")


def strip_extension(path: str) -> str:
    """Remove the final extension from the file name, if it has one."""
    extension_bytes = f"octet_length(substring_index({path}, '.', -1)) + 1"
    return _drop_last_bytes(
        path, f"({extension_bytes}) * int(contains({file_name(path)}, '.'))"
    )


def top_folder(path: str) -> str:
    """Return the first segment of a path."""
    return f"substring_index({path}, '/', 1)"


def strip_top_folder(path: str) -> str:
    """Return the path relative to its ``top_folder``."""
    return strip_prefix(path, top_folder(path))


def _drop_last_bytes(path: str, n_bytes: str) -> str:
    return f"string(substring(binary({path}), 1, octet_length({path}) - {n_bytes}))"
