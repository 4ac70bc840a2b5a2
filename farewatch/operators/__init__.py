"""DataFrame -> DataFrame transforms.  None of them does I/O; all accept batch
and streaming input unless their docstring says otherwise."""
