"""Named jobs: compositions of operators that read tables and return results."""
