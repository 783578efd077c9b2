"""Models trained on segments or cycles. Fitted state is held in DataFrames, never in driver-side objects."""
