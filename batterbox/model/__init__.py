"""Split, assemble, train, score and evaluate the 14-class outcome network."""
