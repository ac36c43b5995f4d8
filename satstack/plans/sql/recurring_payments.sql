WITH {candles},
{bank},
{recurring}
SELECT * FROM recurring
