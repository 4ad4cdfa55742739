"""Exception types raised by the library."""


class CambistError(Exception):
    """Base class for all cambist exceptions."""


class FeedError(CambistError):
    """Raised when the rate feed does not return a valid response."""


class MissingColumnsError(CambistError):
    """Raised when an input is missing a required column."""


class StorageError(CambistError):
    """Raised when a stored table or load is missing, is invalid or cannot be published."""


class ZeroRateError(CambistError):
    """Raised when a currency conversion would divide revenue by a zero rate."""
