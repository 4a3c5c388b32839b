"""Convolutional and recurrent classifiers with data-parallel training and batch inference over Arrow."""
