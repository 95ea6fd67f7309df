"""Minimal readers and writers for WKT, WKB, PostgreSQL COPY and vector tiles, based on their specifications."""

import json
import re
import struct
from collections import defaultdict

from tests.support.planar import Shape


def read_wkt(text):
    if text is None:
        return None
    geom_type, body = text.split(" ", 1)
    coords = json.loads(
        re.sub(r"([^\s(),]+) ([^\s(),]+)", r"(\1,\2)", body)
        .replace("(", "[")
        .replace(")", "]")
    )
    members, is_polygon = (
        coords if geom_type.startswith("MULTI") else [coords]
    ), geom_type.endswith("POLYGON")
    members = members if is_polygon else [[path] for path in members]
    return Shape(
        [[[tuple(point) for point in ring] for ring in member] for member in members],
        is_polygon,
    )


def copy_field(value):
    escapes = str.maketrans({"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"})
    return r"\N" if value is None else str(value).translate(escapes)


def format_array_literal(texts):
    if texts is None:
        return None
    escapes = str.maketrans({"\\": r"\\", '"': r"\""})
    return (
        "{"
        + ",".join(
            "NULL" if text is None else f'"{text.translate(escapes)}"' for text in texts
        )
        + "}"
    )


def write_wkb(shape, byte_order="<"):
    def encode_header(type_code, count):
        return struct.pack(f"{byte_order}BII", byte_order == "<", type_code, count)

    def encode_polygon(member):
        rings = (
            struct.pack(f"{byte_order}I{2 * len(ring)}d", len(ring), *sum(ring, ()))
            for ring in member
        )
        return encode_header(3, len(member)) + b"".join(rings)

    members = [encode_polygon(member) for member in shape.members]
    return (
        members[0]
        if len(members) == 1
        else encode_header(6, len(members)) + b"".join(members)
    )


def _decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def _decode_message(data):
    stream, fields = iter(data), defaultdict(list)
    for tag in _decode_varints(stream):
        size_or_value = 8 if tag & 7 == 1 else next(_decode_varints(stream))
        fields[tag >> 3].append(
            size_or_value
            if tag & 7 == 0
            else bytes(next(stream) for _ in range(size_or_value))
        )
    return fields


def _decode_paths(data):
    varints, paths, cursor = _decode_varints(data), [], (0, 0)
    for command in varints:
        if command & 7 == 7:
            paths[-1].append(paths[-1][0])
            continue
        paths += [[]] * (command & 7 == 1)
        for _ in range(command >> 3):
            cursor = tuple(
                coord + (delta >> 1 ^ -(delta & 1))
                for coord, delta in zip(cursor, varints)
            )
            paths[-1].append(cursor)
    return paths


def read_tile(data):
    """Decode a vector tile, mapping each layer name to its features as (id, properties, paths in tile coordinates)."""
    layers = {}
    for layer in map(_decode_message, _decode_message(data)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [
            struct.unpack("<d", _decode_message(value)[3][0])[0] for value in layer[4]
        ]
        features = layers[layer[1][0].decode()] = []
        for feature in map(_decode_message, layer[2]):
            tags = list(_decode_varints(feature[2][0]))
            properties = {
                layer[3][key].decode(): values[value]
                for key, value in zip(tags[::2], tags[1::2])
            }
            features.append((feature[1][0], properties, _decode_paths(feature[4][0])))
    return layers
