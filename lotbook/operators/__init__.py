"""DataFrame-to-DataFrame transformations.

Parameters named ``ledger``, ``prices`` and ``cash`` are the warehouse tables as processed by
``lotbook.operators.tidy``; ``trades`` is the output of ``lotbook.operators.trades.complete_trades``.
"""
