"""DataFrame -> DataFrame operators of the tag analytics."""
