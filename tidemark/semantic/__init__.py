"""A declarative semantic model over the daily price table and the engine
that answers metric requests against it."""
