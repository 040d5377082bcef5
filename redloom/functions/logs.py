"""SQL expressions for parsing batch logs and pool scheduler logs.

Regular expressions are many times slower than plain string functions, so they only match
the prefix of a line, and string functions extract its fields.
"""

import re
from dataclasses import dataclass

from redloom.functions.expressions import text

# Batch logs: the prefix of a stage event. The rest of the format is configurable; see ``LogPatterns``.
STAGE_EVENT_PATTERN = (
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?: (?:Starting|Finished): "
)
FAILURE_FIELDS = {
    "exit_code": "int",
    "signal_no": "int",
    "task_id": "bigint",
    "host": "string",
}

# Pool scheduler logs: the event header, and the message prefixes of start and finish events.
POOL_EVENT_PATTERN = r"\A\d{3} \(\d+\.\d{1,18}\.\d+\) \d\d/\d\d \d\d:\d\d:\d\d "
POOL_START = "Job executing"
POOL_FINISH = "Job terminated"

# Keywords that indicate a possible error in any log type.
ERROR_KEYWORDS = ("error", "warn", "traceback", "oom", "memory")


@dataclass(frozen=True)
class LogPatterns:
    """Regular expressions for parsing tasks from batch logs. Each must match in full; the defaults are for main logs.

    ``log_pattern`` matches the log name, and its first capture group, if any, is the job number.
    ``task_pattern`` matches the description of a stage event and captures the input path and the task id.
    ``failure_pattern`` matches a failure line, and ``failure_groups`` maps its groups, in order, to ``FAILURE_FIELDS``.
    """

    log_pattern: str = r"slurm-(\d{1,18})\.out"
    task_pattern: str = r"estimate (.*) id=(\d{1,18})"
    failure_pattern: str = (
        r"Error: task failed: ret=(\d{1,9}), signal=(\d{1,9}), id=(\d{1,18}), host=([^,]+), slot=\d+\."
    )
    failure_groups: str = "exit_code signal_no task_id host"

    def __post_init__(self) -> None:
        if not {"task_id"} <= set(self.failure_groups.split()) <= set(FAILURE_FIELDS):
            raise ValueError(
                f"failure_groups must have task_id, and nothing but {', '.join(FAILURE_FIELDS)}"
            )

    def is_log(self, log_name: str) -> str:
        """Check whether a log name matches ``log_pattern``."""
        return is_full_match(log_name, self.log_pattern)

    def job_number(self, log_name: str) -> str:
        """Extract the job number from a log name, or null if it has none."""
        return _extract_typed_group(log_name, self.log_pattern, 1, "bigint")

    def task_id(self, description: str) -> str:
        """Extract the task id from a description, or null if it does not match ``task_pattern``."""
        return _extract_typed_group(description, self.task_pattern, 2, "bigint")

    def task_path(self, description: str) -> str:
        """Extract the input path from a description that has a ``task_id``."""
        return _extract_typed_group(description, self.task_pattern, 1, "string")

    def is_failure(self, line: str) -> str:
        """Check whether a line reports a failed task."""
        return is_full_match(line, self.failure_pattern)

    def failure(self, line: str) -> dict[str, str]:
        """Extract the ``FAILURE_FIELDS`` from a failure line. Fields not listed in ``failure_groups`` are null."""
        group_indices = {
            name: index for index, name in enumerate(self.failure_groups.split(), 1)
        }
        return {
            name: (
                _extract_typed_group(
                    line, self.failure_pattern, group_indices[name], data_type
                )
                if name in group_indices
                else f"{data_type}(NULL)"
            )
            for name, data_type in FAILURE_FIELDS.items()
        }


def is_full_match(line: str, pattern: str) -> str:
    """Check whether the pattern matches the whole line. Its literal prefix is tested first so scans can skip rows."""
    literal_prefix = (
        "" if "|" in pattern else re.match(r"(?:[\w /:=,-](?![*?{]))*", pattern).group()
    )
    return f"(startswith({line}, {text(literal_prefix)}) AND {contains_pattern(line, _anchor_pattern(pattern))})"


def _anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. The trailing empty group ensures that group 1 always exists."""
    return rf"(?s)\A(?:{pattern})\z()"


def _extract_typed_group(
    line: str, pattern: str, group_index: int, data_type: str
) -> str:
    return f"try_cast({extract_group(line, _anchor_pattern(pattern), group_index)} AS {data_type})"


def contains_pattern(line: str, pattern: str) -> str:
    """Check whether the pattern matches anywhere in the line."""
    return f"({line} RLIKE {text(pattern)})"


def extract_group(line: str, pattern: str, group: int) -> str:
    """Extract a possibly empty capture group from the first match, or null if there is no match."""
    return f"get(regexp_extract_all({line}, {text(pattern)}, {group}), 0)"


def substring_after(line: str, delimiter: str) -> str:
    """Return the text after the first occurrence of ``delimiter`` (a SQL expression), or null if it is not found."""
    return f"substring({line}, nullif(instr({line}, {delimiter}), 0) + length({delimiter}))"


def ascii_lower(line: str) -> str:
    """Lowercase a line for ASCII keyword matching. The Kelvin sign is replaced first so it does not become a k."""
    return f"lower(replace({line}, '\N{KELVIN SIGN}', '?'))"


def has_error_keyword(lowercase_line: str) -> str:
    """Check whether a lowercase line contains any of the ``ERROR_KEYWORDS``, including inside a longer word."""
    return (
        "("
        + " OR ".join(
            f"contains({lowercase_line}, '{keyword}')" for keyword in ERROR_KEYWORDS
        )
        + ")"
    )


def parse_timestamp(timestamp: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]``, truncated to microseconds. Invalid dates and times return null."""
    return f"if(startswith({timestamp}, '0000'), NULL, try_cast(left({timestamp}, 26) AS timestamp_ntz))"


def microseconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in microseconds, for timestamps without a time zone."""
    return f"bigint(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS decimal(19, 6)) * 1000000)"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in whole seconds, for timestamps without a time zone."""
    return f"bigint(CAST({end} - {start} AS INTERVAL SECOND))"
