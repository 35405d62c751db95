"""Input readers and output writers, with atomic commits so that an interrupted job exposes no partial output."""
