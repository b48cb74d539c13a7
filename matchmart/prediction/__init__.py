"""Match outcome prediction (win, draw or loss) and evaluation of forecasts against results."""
