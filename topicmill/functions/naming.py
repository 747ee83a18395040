"""Checkpoint names, such as ``topics_Accuracy_87_5_step_200.pt``.

Each rule comes twice: for columns of training logs, and for the one checkpoint
that a training run is saving or resuming.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The name format (model, accuracy, step) and the pattern that extracts the step from a path.
# The step comes after the last underscore and before the next dot.
NAME_FORMAT = "%s_Accuracy_%s_step_%d.pt"
STEP_PATTERN = r"(?:^|_)([0-9]{1,18})(?![^.])(?![^_]*_)"
ACCURACY_PLACES = 4
_TRAILING_ZEROS = r"(?<=[0-9])0+$"


def checkpoint_name(model_name: Column, accuracy: Column, step: Column) -> Column:
    """Build a checkpoint name from the model name, accuracy in percent and step; null if any input is null."""
    # format_number rounds the exact binary value half to even, as Python does.
    accuracy_str = F.translate(
        F.regexp_replace(
            F.format_number(accuracy, ACCURACY_PLACES), _TRAILING_ZEROS, ""
        ),
        ".",
        "_",
    )
    all_not_null = model_name.isNotNull() & accuracy.isNotNull() & step.isNotNull()
    return F.when(
        all_not_null, F.format_string(NAME_FORMAT, model_name, accuracy_str, step)
    )


def checkpoint_step(path: Column) -> Column:
    """Extract the step from a checkpoint path; null if the path has none."""
    return F.nullif(F.regexp_extract(path, STEP_PATTERN, 1), F.lit("")).cast("bigint")


def format_checkpoint_name(model_name: str, accuracy: float, step: int) -> str:
    """Build a single checkpoint name. Python equivalent of ``checkpoint_name``."""
    accuracy_str = re.sub(
        _TRAILING_ZEROS, "", f"{accuracy:.{ACCURACY_PLACES}f}"
    ).replace(".", "_")
    return NAME_FORMAT % (model_name, accuracy_str, step)


def parse_step(path: str) -> int | None:
    """Extract the step from a single checkpoint path. Python equivalent of ``checkpoint_step``."""
    match = re.search(STEP_PATTERN, path)
    return int(match[1]) if match else None
