"""Plans that compose the operators: the lake build, the property graph and its traversals."""
