"""The jobs of the consolidated data platform, one function per report."""
