"""Analysis of the free-text places where animals are found."""
