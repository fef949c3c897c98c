"""Jobs: compositions of sources and operators that read a feed folder."""
