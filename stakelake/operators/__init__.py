"""DataFrame -> DataFrame operators over snapshot rows, the lake and the mart."""
