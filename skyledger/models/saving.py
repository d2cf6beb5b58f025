"""Persist model parameters as a human-readable JSON file."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from skyledger.files import SharedPath

_FILE_NAME = "parameters.json"


@dataclass(frozen=True)
class ModelParameters:
    """Base class for models with JSON-serializable numeric parameters."""

    def save(self, model_dir: SharedPath) -> None:
        """Write the model to a directory that does not already contain one."""
        (model_dir / _FILE_NAME).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, model_dir: SharedPath) -> Self:
        """Load a model written by `save`."""
        return cls(**json.loads((model_dir / _FILE_NAME).read_text()))
