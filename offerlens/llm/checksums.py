"""Validators for checksums embedded in credentials. Each takes the full credential string."""

import base64
import binascii
import hashlib
import string
import zlib

# Base62, Base58Check and Bech32 (BIP 173) alphabets, and the Bech32 generator coefficients.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# CRC-24 parameters for OpenPGP ASCII armour (RFC 4880).
_CRC24_INIT = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def has_crc32_suffix(token: str) -> bool:
    """Check whether `prefix_...` ends with the CRC-32 of its random part as six Base62 digits."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def is_base58check(key: str) -> bool:
    """Check whether the last four decoded bytes match the payload's double SHA-256 prefix."""
    number = _decode_base_n(key, _BASE58)
    leading_zeros = bytes(len(key) - len(key.lstrip("1")))
    decoded = leading_zeros + number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Check whether the last six characters are the Bech32 checksum of the prefix and data."""
    prefix, _, digits = key.lower().rpartition("1")
    high, low = zip(*(divmod(ord(char), 32) for char in prefix))
    checksum = 1
    for value in (*high, 0, *low, *map(_BECH32.index, digits)):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def has_armor_crc24(block: str) -> bool:
    """Check whether an OpenPGP block decodes and matches its `=` checksum line, if present."""
    lines = [line.strip() for line in block.splitlines()[1:-1] if ":" not in line]
    expected_crc = (
        lines.pop()[1:]
        if lines and len(lines[-1]) == 5 and lines[-1][0] == "="
        else None
    )
    try:
        decoded = base64.b64decode("".join(lines), validate=True)
    except binascii.Error:
        return False
    return bool(decoded) and expected_crc in (
        None,
        base64.b64encode(_crc24(decoded)).decode(),
    )


def _crc24(content: bytes) -> bytes:
    crc = _CRC24_INIT
    for byte in content:
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ _CRC24_POLYNOMIAL * (crc >> 23)
    return crc.to_bytes(3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
