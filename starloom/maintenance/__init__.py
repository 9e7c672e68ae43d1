"""Fact table maintenance: archiving, compaction, statistics and key repair."""
