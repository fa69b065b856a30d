"""Readers for the three raw feeds and the metro and bus side tables, plus
the text report layouts used for hand-offs between jobs."""
