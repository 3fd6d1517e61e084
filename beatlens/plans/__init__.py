"""The batch jobs. Each takes a session and either an input folder or a ``Study``."""
