"""DataFrame -> DataFrame operators of the landing job and its reports."""
