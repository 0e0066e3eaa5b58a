SELECT id, symbol FROM instruments WHERE ends_with(symbol, 'USDT')
