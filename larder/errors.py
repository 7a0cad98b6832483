"""Exception types that callers can handle separately."""


class LarderError(Exception):
    """Base class for the library's exceptions."""


class InputError(LarderError):
    """An input is missing or lacks data that the job requires."""


class StageFailed(LarderError):
    """A named stage of a job failed; the original error is the ``__cause__``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
