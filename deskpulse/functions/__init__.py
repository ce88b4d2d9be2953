"""Column-level building blocks: text parsing, exact decimals, calendar and labels."""
