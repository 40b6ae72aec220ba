"""Whole jobs composed from the operators: the sales-by-film load and the film list load."""
