"""Column functions: display rounding and formatting, and the Avro wire codec."""

__all__ = []
