"""Jobs: operators wired to the stored tables of one folder, one function per report or refresh."""
