"""DataFrame -> DataFrame operators for keyed streams and changelogs."""
