"""Price history and market structure analytics."""
